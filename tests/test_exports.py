"""Exports as one file, written by several tasks, on rows made up for the test."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from ledgerlake.sources.sinks import export_csv


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_one_ordered_csv_file(spark, workdir, scheme):
    text = F.when(F.col("id") % 3 == 0, F.lit('a "quoted", line\nbreak')).otherwise(F.lit("é"))
    rows = spark.range(5000).select("id", text.alias('the "text"'), F.timestamp_seconds("id").alias("at"))
    path = export_csv(rows.repartition(7).orderBy("id"), f"{scheme}{workdir}/out")
    with open(path.removeprefix("file://"), newline="") as file:
        header, *found = csv.reader(file)
    assert header == ["id", 'the "text"', "at"] and [int(row[0]) for row in found] == list(range(5000))
    assert found[3] == ["3", 'a "quoted", line\nbreak', "1970-01-01T00:00:03.000Z"]
