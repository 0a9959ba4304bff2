"""Foreign-currency invoices valued in one currency, at the rates of their day and of today."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rates_on(days: DataFrame, quotes: DataFrame, base: str = "USD") -> DataFrame:
    """``(currency, day, rate)``: for each row of ``days`` (currency, day) the newest quote not after the day.

    ``quotes``: base_currency, target_currency, rate, rate_date.  Days and quotes of
    a currency are put in one order and each day takes over the last rate before it,
    so no day is paired with all quotes.  The days must be distinct: a currency then
    has at most as many rows as the calendar, however many invoices there are.  Of
    several quotes on one day the highest counts.
    """
    quoted = quotes.filter((F.col("base_currency") == base) & F.col("rate_date").isNotNull()).groupBy(
        F.col("target_currency").alias("currency"), F.col("rate_date").alias("day")).agg(F.max(F.col("rate").cast("double")).alias("quote"))
    points = days.select("currency", "day", F.lit(True).alias("asked")).unionByName(quoted, allowMissingColumns=True)
    order = Window.partitionBy("currency").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return points.withColumn("rate", F.last("quote", ignorenulls=True).over(order)).filter("asked").select("currency", "day", "rate")


def fx_exposure(invoices: DataFrame, quotes: DataFrame, as_of: str, base: str = "USD") -> tuple[DataFrame, DataFrame]:
    """Unpaid foreign-currency invoices per tenant, type and currency, and the invoices that have no rate.

    ``booked_usd`` values each invoice at the rate of its issue day and
    ``current_usd`` at that of ``as_of``; an invoice that lacks either counts in no
    figure.  Currencies are compared without spaces around them and in upper case;
    credits (negative amounts) reduce the exposure.
    """
    currency = F.upper(F.trim("currency"))
    unpaid = invoices.filter(F.col("type").isin("receivable", "payable") & (F.col("status") != "paid") & F.col("amount").isNotNull()
                             & F.col("issued_date").isNotNull() & (currency != "") & (currency != base)).withColumn("currency", currency)
    # Rates are looked up once per currency and day, and joined on both: invoices in one common currency are spread by day.
    days = unpaid.select("currency", F.col("issued_date").alias("day"))
    today = days.select("currency", F.lit(as_of).cast("date").alias("day"))
    rates = rates_on(days.unionByName(today).distinct(), quotes, base)
    current = rates.filter(F.col("day") == F.lit(as_of).cast("date")).select("currency", F.col("rate").alias("current_rate"))
    known = rates.join(current, "currency").filter("rate is not null and current_rate is not null").withColumnRenamed("day", "issued_date")
    valued = unpaid.join(known, ["currency", "issued_date"], "left")
    amount = F.col("amount").cast("double")
    exposure = valued.filter("rate is not null").groupBy("tenant_id", "type", "currency").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.sum(amount / F.col("rate")).alias("booked_usd"), F.sum(amount / F.col("current_rate")).alias("current_usd"))
    rejects = valued.filter("rate is null").select("id", "tenant_id", "currency", "issued_date", F.lit("no exchange rate").alias("reject_reason"))
    return exposure, rejects
