"""Publishing, staging and key-range storage keep earlier versions and switch atomically."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators.concurrent import run_all
from marquee.plans.outputs import OutputStore
from marquee.streaming.tables import KeyRangeTable, ProgressLog, VersionedTable


def test_run_all_keeps_order_and_raises_after_all_finished():
    done = []

    def ok(i):
        done.append(i)
        return i * 2

    def bad():
        raise ValueError("boom")

    assert run_all([(i, lambda i=i: ok(i)) for i in range(5)]) == {i: i * 2 for i in range(5)}
    with pytest.raises(ValueError):
        run_all([("a", lambda: ok(10)), ("b", bad), ("c", lambda: ok(11))])
    assert {10, 11} <= set(done)


def test_staged_tables_stay_invisible_until_committed(spark, scratch):
    store = OutputStore(spark, scratch)
    store.publish({"t": spark.range(3)})
    staged = store.stage({"t": spark.range(5)})
    assert store.read("t").count() == 3
    assert store.read_staged(staged)["t"].count() == 5
    store.commit(staged)
    assert store.read("t").count() == 5
    assert len({r.location for r in spark.read.parquet(store.manifest_path).collect()}) == 2


def test_versioned_table_reads_only_committed_snapshots(spark, scratch):
    table = VersionedTable(spark, scratch)
    assert table.read() is None and table.latest() is None
    table.commit(spark.range(2), 1, batch_id=7)
    table.commit(spark.range(4), 2, batch_id=8)
    assert table.read().count() == 4 and table.read(1).count() == 2
    assert table.has_batch(7) and not table.has_batch(9)


def test_key_ranges_rewrite_only_touched_ranges(spark, scratch):
    table = KeyRangeTable(spark, scratch, "k", width=10)
    table.replace_ranges(spark.range(0, 30).select(F.col("id").alias("k"), F.lit("a").alias("v")))
    changed = spark.createDataFrame([(5, "b"), (6, "b")], "k long, v string")
    merged = table.rows_in_ranges_of(changed).join(changed, "k", "left_anti").unionByName(changed)
    assert merged.count() == 10
    table.replace_ranges(merged)
    rows = {r.k: r.v for r in table.read().collect()}
    assert len(rows) == 30 and rows[5] == "b" and rows[15] == "a"
    log = spark.read.parquet(f"{scratch}/_ranges")
    assert log.where("key_range = 0").count() == 2 and log.where("key_range = 1").count() == 1
    progress = ProgressLog(spark, f"{scratch}/progress")
    assert progress.latest() is None
    progress.record(batch_id=1)
    assert progress.has_batch(1) and progress.latest().version == 1
