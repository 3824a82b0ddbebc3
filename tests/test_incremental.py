"""Incremental merges: any split into increments, repeats and restarts give the one-pass result."""

from __future__ import annotations

import time

import pytest
from builders import data_dir
from oracle import normalised
from pyspark.sql import functions as F

from marquee.plans import STRICT
from marquee.plans.current import current_customers, current_rentals, distinct_payments
from marquee.plans.facts import fact_payment, fact_rental
from marquee.plans.warehouse import build_tables
from marquee.sources.reader import load_sources
from marquee.streaming.incremental import (
    PaymentFactUpdater,
    RentalFactUpdater,
    customer_state_table,
    payment_state_table,
    rental_state_table,
)
from marquee.streaming.tables import KeyRangeTable, ProgressLog

# Narrow key ranges so the small test tables span many ranges.
WIDTH = 97


def _rows(df):
    return normalised([tuple(r) for r in df.select(sorted(df.columns)).collect()])


def _rental_state(spark, folder):
    return rental_state_table(KeyRangeTable(spark, f"{folder}/r", "rental_id", WIDTH), ProgressLog(spark, f"{folder}/rp"))


def _payment_state(spark, folder):
    return payment_state_table(KeyRangeTable(spark, f"{folder}/f", "payment_id", WIDTH), ProgressLog(spark, f"{folder}/fp"))


def _cuts(feed, n):
    """``n`` increasing last_update bounds splitting the feed into roughly equal increments."""
    probs = [i / n for i in range(1, n)]
    return feed.select(F.percentile_approx("last_update", probs, 10000)).first()[0]


def test_rental_state_any_increments(spark, scratch):
    src = load_sources(spark, data_dir("odd"), ["rental"])
    feed = src["rental"]
    expected = _rows(current_rentals(feed))
    state = rental_state_table(KeyRangeTable(spark, f"{scratch}/rentals", "rental_id", WIDTH), ProgressLog(spark, f"{scratch}/p"))
    for bound in _cuts(feed, 4):
        state.apply(feed, upto=bound)
        state.apply(feed, upto=bound)  # the same increment again changes nothing
    # a new handle on the same folder resumes where the last one stopped
    resumed = rental_state_table(KeyRangeTable(spark, f"{scratch}/rentals", "rental_id", WIDTH), ProgressLog(spark, f"{scratch}/p"))
    assert _rows(resumed.apply(feed)) == expected
    assert _rows(resumed.apply(feed)) == expected


def test_customer_state_is_type_one(spark, scratch):
    feed = load_sources(spark, data_dir("odd"), ["renter"])["renter"]
    state = customer_state_table(KeyRangeTable(spark, f"{scratch}/customers", "customer_id", 7), ProgressLog(spark, f"{scratch}/p"))
    for bound in _cuts(feed, 3):
        state.apply(feed, upto=bound)
    assert _rows(state.apply(feed)) == _rows(current_customers(feed))


def test_rental_fact_follows_feed(spark, scratch):
    src = load_sources(spark, data_dir("sf0.001"))
    dims = build_tables(src, STRICT)
    feed = src["rental"]
    upd = RentalFactUpdater(_rental_state(spark, scratch), dims, src["inventory"])
    for bound in _cuts(feed, 3):
        got = upd.apply(feed, upto=bound)
        seen = feed.where(F.col("last_update") <= F.lit(bound))
        want = fact_rental(current_rentals(seen), src["inventory"], dims["dim_customer"], dims["dim_film"],
                           dims["dim_store"], dims["dim_staff"], STRICT)
        assert _rows(got) == _rows(want)
    assert _rows(upd.apply(feed)) == _rows(dims["fact_rental"])


def test_payment_fact_appends_and_refreshes(spark, scratch):
    src = load_sources(spark, data_dir("sf0.001"))
    dims = build_tables(src, STRICT)
    upd = PaymentFactUpdater(_rental_state(spark, scratch), _payment_state(spark, scratch), dims, src["inventory"])
    for bound in _cuts(src["payment"], 3):
        got = upd.apply(src["rental"], src["payment"], upto=bound)
        seen_p = src["payment"].where(F.col("last_update") <= F.lit(bound))
        seen_r = src["rental"].where(F.col("last_update") <= F.lit(bound))
        want = fact_payment(distinct_payments(seen_p), current_rentals(seen_r), src["inventory"], dims["dim_customer"],
                            dims["dim_film"], dims["dim_store"], dims["dim_staff"], STRICT)
        assert _rows(got) == _rows(want)
    final = upd.apply(src["rental"], src["payment"])
    assert _rows(final) == _rows(dims["fact_payment"])
    assert final.count() == final.select("payment_id").distinct().count()


def test_rewrite_without_recorded_mark_is_harmless(spark, scratch):
    feed = load_sources(spark, data_dir("odd"), ["rental"])["rental"]
    table = KeyRangeTable(spark, f"{scratch}/rentals", "rental_id", WIDTH)
    first = rental_state_table(table, ProgressLog(spark, f"{scratch}/p1"))
    first.apply(feed, upto=_cuts(feed, 2)[0])
    # a stop after the ranges were rewritten but before the mark was recorded looks like an empty log
    again = rental_state_table(table, ProgressLog(spark, f"{scratch}/p2"))
    assert _rows(again.apply(feed)) == _rows(current_rentals(feed))


@pytest.mark.parametrize("ahead", ["rental", "payment"])
def test_payment_fact_with_one_feed_ahead(spark, scratch, ahead):
    src = load_sources(spark, data_dir("sf0.001"))
    dims = build_tables(src, STRICT)
    upd = PaymentFactUpdater(_rental_state(spark, scratch), _payment_state(spark, scratch), dims, src["inventory"])
    early = {n: src[n].where(F.col("last_update") <= F.lit(_cuts(src[n], 2)[0])) for n in ("rental", "payment")}
    upd.apply(*[src[n] if n == ahead else early[n] for n in ("rental", "payment")])
    assert _rows(upd.apply(src["rental"], src["payment"])) == _rows(dims["fact_payment"])


def test_marks_do_not_depend_on_the_process_zone(spark, scratch, monkeypatch):
    feed = load_sources(spark, data_dir("odd"), ["rental"])["rental"]
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        state = _rental_state(spark, scratch)
        bounds = sorted(r[0] for r in feed.select("last_update").distinct().orderBy(F.desc("last_update")).limit(3).collect())
        for bound in bounds:
            seen = feed.where(F.col("last_update") <= F.lit(str(bound)).cast("timestamp_ntz"))
            assert state.apply(feed, upto=bound).count() == current_rentals(seen).count()
        assert _rows(state.apply(feed)) == _rows(current_rentals(feed))
    finally:
        monkeypatch.undo()
        time.tzset()


def test_rental_fact_follows_renumbered_dimensions(spark, scratch):
    src = load_sources(spark, data_dir("sf0.001"))
    bound = _cuts(src["rental"], 2)[0]
    RentalFactUpdater(_rental_state(spark, scratch), build_tables(src, STRICT), src["inventory"]).apply(src["rental"], upto=bound)
    first = src["renter"].orderBy("customer_id").limit(1)
    src["renter"] = src["renter"].unionByName(first.withColumn("customer_id", F.lit(-5).cast("long")))
    rebuilt = build_tables(src, STRICT)
    again = RentalFactUpdater(_rental_state(spark, scratch), rebuilt, src["inventory"])
    assert _rows(again.apply(src["rental"])) == _rows(rebuilt["fact_rental"])


def test_reads_only_current_files(spark, scratch):
    """Rewriting one range again and again leaves as many files to read as it has now."""
    table = KeyRangeTable(spark, f"{scratch}/t", "id", 10)
    for n in range(4):
        table.replace_ranges(spark.range(20).withColumn("n", F.lit(n)).coalesce(1))
        files = table.read().inputFiles()
        assert len(files) == 2 and {r.n for r in table.read().collect()} == {n}
