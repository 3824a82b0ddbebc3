"""Exact numbers of different renting customers for any period, from monthly bitmaps.

Distinct counts don't add up, but bitmaps of customers do: a month keeps one
bit per customer who rented, and a longer period is the union of its months.
Customer keys are dense, so 32,768 customers take 4 KB, and a stored month
answers every later question without the rentals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def monthly_renters(wh: dict[str, DataFrame]) -> DataFrame:
    """Rentals and a bitmap of customers per ``store``, ``month`` and ``block`` of 32,768 customer keys."""
    month = F.trunc(F.to_date(F.col("date_key_rental").cast("string"), "yyyyMMdd"), "month")
    per_block = wh["fact_rental"].groupBy("store_key", month.alias("month"), F.bitmap_bucket_number("customer_key").alias("block")).agg(
        F.count(F.lit(1)).alias("rentals"), F.bitmap_construct_agg(F.bitmap_bit_position("customer_key")).alias("customers")
    )
    stores = wh["dim_store"].select("store_key", F.col("store_id").cast("string").alias("store"))
    return per_block.join(stores, "store_key").select("store", "month", "block", "rentals", "customers")


def renters_by_period(monthly: DataFrame) -> DataFrame:
    """Rentals and distinct customers per store, and for ``all`` stores, by month, quarter, year and in ``total``.

    ``monthly`` comes from :func:`monthly_renters`.  The total starts with the
    first month that any store has.  Periods without rentals have no row.
    """
    first = monthly.agg(F.min("month")).scalar()
    starts = {p: F.trunc("month", p) for p in ("month", "quarter", "year")} | {"total": first}
    periods = F.array(*[F.struct(F.lit(p).alias("period"), start.alias("period_start")) for p, start in starts.items()])
    blocks = (
        monthly.select(F.explode(F.array("store", F.lit("all"))).alias("store"), "month", "block", "rentals", "customers")
        .select("store", F.inline(periods), "block", "rentals", "customers")
        .groupBy("store", "period", "period_start", "block")
        .agg(F.sum("rentals").alias("rentals"), F.bitmap_count(F.bitmap_or_agg("customers")).alias("customers"))
    )
    return blocks.groupBy("store", "period", "period_start").agg(F.sum("rentals").alias("rentals"), F.sum("customers").alias("customers"))
