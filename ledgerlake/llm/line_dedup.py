"""Lines that many documents share, such as menus, notices and licence headers, kept in one document only.

Lines are compared by the digest of their normalised form, so only 16 bytes a
line are shuffled.  Every document learns the positions of the lines it loses,
and its text is put together from what lies between them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"


def line_digests(text: Column, min_chars: int) -> Column:
    """For each line of ``text`` the digest of its normalised form, null where that is shorter than ``min_chars``."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    trimmed = F.transform(F.split(folded, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))
    return F.transform(trimmed, lambda line: F.when(F.length(line) >= min_chars, F.md5(line)))


def without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the given sorted positions."""
    before = F.concat(F.array(F.lit(-1)), F.slice(dropped, 1, F.size(dropped) - 1))
    marks = F.flatten(F.zip_with(before, dropped, lambda last, at: F.concat(F.array_repeat(F.lit(False), at - last - 1), F.array(F.lit(True)))))
    return F.array_join(F.zip_with(F.split(text, "\n"), marks, lambda line, mark: F.when(mark, None).otherwise(line)), "\n")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``(id_col, n_lines, n_dropped, text)`` of every row of ``docs``, without the lines that others share.

    Lines are equal if they are so without white space at their ends and with A-Z
    as a-z.  Those of at least ``min_chars`` characters that ``min_docs`` rows or
    more hold are dropped from all texts but those of the largest id holding them;
    there each of its repeats stays.  ``n_lines`` counts lines before dropping.

    A null text is one empty line.  Every row counts as a document, also if it
    repeats another or has a null id, which counts as smaller than all others.
    Other columns are ignored.
    """
    from ledgerlake.session import checkpoint_root

    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    # Written first: digests serve for counting and for finding the lines again, and Spark can split a line that
    # fills a third of the texts only where both sides of a join are plain shuffles.
    lines = rows.select("id", F.md5("text").alias("digest"), line_digests(F.col("text"), min_chars).alias("lines")).checkpoint()
    held = lines.select("id", F.explode(F.array_distinct("lines")).alias("line")).filter("line is not null")
    repeated = held.groupBy(F.unhex("line").alias("line")).agg(F.count(F.lit(1)).alias("holders"), F.max("id").alias("keeper")).filter(
        F.col("holders") >= min_docs).select("line", "keeper").checkpoint()
    places = lines.select("id", "digest", F.posexplode("lines").alias("at", "line")).filter("line is not null")
    dropped = places.withColumn("line", F.unhex("line")).join(repeated, "line").filter("not id <=> keeper").groupBy(
        F.col("id").alias("of"), "digest").agg(F.array_sort(F.collect_set("at")).alias("dropped"))
    found = rows.join(dropped, F.col("id").eqNullSafe(F.col("of")) & (F.md5("text") == F.col("digest")), "left")
    return found.select(
        F.col("id").alias(id_col), F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("dropped"))).alias("text"))
