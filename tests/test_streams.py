"""Streaming rollups: files arriving over several runs give the batch answer, replays change nothing."""

from __future__ import annotations

from builders import data_dir
from oracle import normalised
from pyspark.sql import functions as F

from marquee.plans.current import current_rentals, distinct_payments
from marquee.sources.reader import load_sources
from marquee.streaming.streams import daily_revenue, hourly_rentals, open_rentals_by_store
from marquee.streaming.tables import VersionedTable


def _rows(df):
    return normalised([tuple(r) for r in df.select(sorted(df.columns)).collect()])


def _land(df, folder, bounds):
    """Write the feed as successive files by last_update, yielding after each one lands."""
    lo = None
    for i, hi in enumerate(bounds + [None]):
        part = df
        if lo is not None:
            part = part.where(F.col("last_update") > F.lit(lo))
        if hi is not None:
            part = part.where(F.col("last_update") <= F.lit(hi))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={i}")
        lo = hi
        yield i


def _bounds(df, n=3):
    return df.select(F.percentile_approx("last_update", [i / n for i in range(1, n)], 10000)).first()[0]


def test_open_and_hourly_rentals(spark, scratch):
    src = load_sources(spark, data_dir("odd"), ["rental", "inventory"])
    rental, inventory = src["rental"], src["inventory"]
    feed_dir = f"{scratch}/feed"
    for _ in _land(rental, feed_dir, _bounds(rental)):
        opened = open_rentals_by_store(spark, f"{feed_dir}/*", inventory, f"{scratch}/o", f"{scratch}/ck_o", width=997)
        hourly = hourly_rentals(spark, f"{feed_dir}/*", inventory, f"{scratch}/h", f"{scratch}/ck_h", width=997)
    cur = current_rentals(rental).join(inventory.select("inventory_id", "store_id"), "inventory_id")
    want_open = cur.where(F.col("return_date").isNull()).groupBy("store_id").agg(F.count(F.lit(1)).alias("open_rentals"))
    want_hourly = (
        cur.where(F.col("rental_date").isNotNull())
        .groupBy("store_id", F.date_trunc("hour", "rental_date").cast("timestamp_ntz").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("rentals"))
    )
    assert _rows(opened) == _rows(want_open)
    assert _rows(hourly) == _rows(want_hourly)


def test_daily_revenue_counts_resent_payments_once(spark, scratch):
    payment = load_sources(spark, data_dir("odd"), ["payment"])["payment"]
    feed_dir = f"{scratch}/feed"
    for _ in _land(payment, feed_dir, _bounds(payment)):
        got = daily_revenue(spark, f"{feed_dir}/*", VersionedTable(spark, f"{scratch}/d"), f"{scratch}/ck")
    want = distinct_payments(payment).groupBy(F.to_date("payment_date").alias("payment_day")).agg(
        F.sum("amount").cast("decimal(22,2)").alias("total_amount"), F.count(F.lit(1)).alias("payments")
    )
    assert _rows(got) == _rows(want)
    again = daily_revenue(spark, f"{feed_dir}/*", VersionedTable(spark, f"{scratch}/d"), f"{scratch}/ck")
    assert _rows(again) == _rows(want)
