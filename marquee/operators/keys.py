"""Dense surrogate keys 1..N in a given order, computed in parallel.

A global ``row_number()`` window runs in one task, and
``monotonically_increasing_id`` is neither dense nor stable across
recomputation.  Instead the rows are range-partitioned and sorted by the
order columns, each row gets its partition index and position, and the frame
is checkpointed so those numbers are fixed.  A small table of per-partition
row counts (one row per partition, so its size is bounded by the partition
count, not the data) gives each partition its starting offset; the key is
offset + position + 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import scratch_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def add_surrogate_key(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """Prepend ``key`` numbering the rows 1..N in ascending ``order_by``.

    The order columns should be unique (a natural id) for the numbering to be
    repeatable; ties are numbered in an unspecified order.
    """
    scratch_root(df.sparkSession)  # fail early without a shared checkpoint folder
    columns = df.columns
    ordered = (
        df.orderBy(*order_by)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    partition = F.shiftright(F.col("_row_id"), _POSITION_BITS)
    position = F.col("_row_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = ordered.groupBy(partition.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    keyed = ordered.join(F.broadcast(offsets), partition == F.col("_part"))
    return keyed.select(
        (F.col("_offset") + position + 1).cast("long").alias(key), *columns
    )
