"""Finding the records in which a table and its copy differ, without joining the two tables.

Every record falls into a bucket by a hash of its key.  First, checksums of a
few thousand buckets are compared; buckets that differ are opened, their
records are spread over finer buckets, and checksums are compared again.
Only records in fine buckets that still differ are joined and compared value
by value.  A copy that is right costs one scan of each side and no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.staging import staged


def _records(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    # Hashes pass over NULLs, so the places of NULLs are hashed as well.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return df.select(
        F.struct(*keys).alias("key"), F.struct(*columns).alias("record"),
        F.xxhash64(*columns, nulls).alias("checksum"), F.xxhash64(*keys).alias("place"),
    )


def _differing_buckets(original: DataFrame, copy: DataFrame, bucket: Column) -> DataFrame:
    """Buckets whose records are not the same; both sides are summed up before they meet."""
    sides = [
        df.groupBy(bucket.alias("bucket")).agg(F.struct(
            F.count("*").alias("n"), F.bit_xor("checksum").alias("x"), F.sum(F.shiftright("checksum", 32)).alias("s")
        ).alias(name))
        for name, df in (("a", original), ("b", copy))
    ]
    return sides[0].join(sides[1], "bucket", "full").where(~F.col("a").eqNullSafe(F.col("b"))).select("bucket")


def record_differences(original: DataFrame, copy: DataFrame, keys: Sequence[str], levels: Sequence[int] = (12, 24)) -> DataFrame:
    """The key of every record that differs, with ``difference`` and ``changed_columns``.

    ``difference`` is ``missing`` (only in the original), ``extra`` (only in
    the copy) or ``changed``, with the names of the changed columns in
    alphabetical order.  Both tables have the same columns and unique keys;
    NULL equals NULL.  ``levels`` are the bits of the hash that name a bucket
    on each level.
    """
    values = sorted(c for c in original.columns if c not in keys)
    a, b = (_records(df, keys, [*keys, *values]) for df in (original, copy))
    for bits in levels:
        bucket = F.shiftrightunsigned("place", 64 - bits)
        differing = staged(_differing_buckets(a, b, bucket), "differing-buckets")
        a, b = (df.join(differing, bucket == F.col("bucket"), "left_semi") for df in (a, b))
    both = a.select("key", F.col("record").alias("a")).join(b.select("key", F.col("record").alias("b")), "key", "full")
    changed = F.filter(
        F.array(*[F.when(~F.col("a")[c].eqNullSafe(F.col("b")[c]), F.lit(c)) for c in values]).cast("array<string>"),
        lambda c: c.isNotNull(),
    )
    difference = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").when(F.size(changed) > 0, "changed")
    return both.select(
        *[F.col("key")[k].alias(k) for k in keys], difference.alias("difference"),
        F.when(difference == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    ).where("difference is not null")
