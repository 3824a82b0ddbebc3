"""Helpers shared by the text operators: intermediate tables, free column names, connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import scratch_path


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared scratch folder and read it back.

    Cuts the lineage, so work behind it is done once and survives lost executors.
    """
    path = scratch_path(df.sparkSession, "llm", f"{label}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    ``edges`` holds two long columns. Returns ``node`` and ``root``, the smallest node of its component,
    for every node that has an edge to another. Alternates between linking each node's larger neighbours
    to its smallest neighbour and linking its smaller neighbours to that, until nothing changes; the
    rounds grow with the logarithm of the longest path, and nothing is gathered per component.
    """
    a, b = (F.col(c) for c in edges.columns)
    pairs = saved(
        edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "edges"
    )
    before = None
    while True:
        state = tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select("b", "b").distinct()
            )
        before = state
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = saved(small.union(least).distinct(), "edges")
