"""Near-duplicate groups of documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if it is set in over half the hashes of the document's word
shingles. Fingerprints are linked at a small number of differing bits. They are cut into blocks: a pair
that differs in at most ``d`` bits leaves at least ``blocks - d`` blocks untouched, so it meets on one of
the combinations of that many blocks. Pairs that meet are verified, and linked fingerprints form groups.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.tables import components, free_name, saved

_CHUNK = 1 << 16  # shingles whose bits are counted at once


def _fingerprint(text: bytes | None, shingle: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    line, width = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[i:j], 42) for i, j in zip(starts, ends[width - 1 :].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        bits = hashes[i : i + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(bits, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text_col: str = "text", shingle: int = 4):
    """Column with the fingerprint of a text as a signed long.

    ASCII letters count as lower case, words are runs of characters other than ASCII white space, and
    repeated shingles count each time. A text with fewer words than a shingle is one shingle; without
    words, or null, its fingerprint is 0.
    """

    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(x, shingle) for x in texts], dtype="int64")

    return F.pandas_udf(of_batch, "long").asNondeterministic()(F.col(text_col).cast("binary"))


def _block_keys(blocks: int, intact: int) -> list:
    """One long for each combination of ``intact`` blocks: its number, then the bits of those blocks."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), intact)):
        key = F.lit(number).cast("long")
        for i in chosen:
            width = cuts[i + 1] - cuts[i]
            part = F.shiftrightunsigned("fingerprint", cuts[i]).bitwiseAND(F.lit((1 << width) - 1))
            key = F.shiftleft(key, width).bitwiseOR(part)
        keys.append(key)
    return keys


def _links_within(max_distance: int):
    """Links each fingerprint of a bucket to the smallest one that it reaches inside the bucket."""

    def links(bucket: list[int]) -> list[tuple[int, int]]:
        prints = np.sort(np.asarray(bucket, "<i8"))
        bits = prints.view("<u8")  # of a negative number, the bits of its absolute value would be counted
        near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= max_distance
        left, found = np.ones(len(prints), bool), []
        for first in range(len(prints)):
            if left[first]:
                left[first], reached = False, np.array([first])
                while len(reached):
                    reached = np.flatnonzero(near[reached].any(0) & left)
                    left[reached] = False
                    found += [(int(prints[i]), int(prints[first])) for i in reached]
        return found

    def of_batch(buckets: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in links(x)] for x in buckets])

    return F.pandas_udf(of_batch, "array<struct<a:long,b:long>>").asNondeterministic()


def linked_fingerprints(
    prints: DataFrame, max_distance: int = 4, blocks: int = 6, bucket_limit: int = 2048
) -> DataFrame:
    """``node`` and ``root`` for each distinct fingerprint that has a link; ``prints`` has distinct ones.

    More blocks make the keys longer and the buckets smaller: take more for more documents. A bucket of
    up to ``bucket_limit`` fingerprints is compared in memory and gives one link per fingerprint. Those of
    a larger bucket are spread over all values within half the distance of each: two fingerprints are
    linked exactly if they have such a value in common, and at most 2,081 of them can share one at a
    distance of 4, so no group grows with the data. For that, ``max_distance`` has to be even.
    """
    if max_distance % 2 or not 0 <= max_distance < blocks:
        raise ValueError("max_distance has to be even and smaller than the number of blocks")
    keyed = prints.select("fingerprint", F.explode(F.array(*_block_keys(blocks, blocks - max_distance))).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = saved(keyed.join(shared, "key"), "buckets")
    small = (
        members.where(F.col("size") <= bucket_limit)
        .groupBy("key")
        .agg(F.collect_list("fingerprint").alias("bucket"))
        .select(F.inline(_links_within(max_distance)("bucket")))
    )
    flips = [0] + [
        sum(1 << bit for bit in bits) for n in range(1, max_distance // 2 + 1) for bits in combinations(range(64), n)
    ]
    signed = np.array(flips, "<u8").view("<i8").tolist()
    large = (
        members.where(F.col("size") > bucket_limit)
        .select("fingerprint")
        .distinct()
        .withColumn("flip", F.explode(F.from_json(F.lit(str(signed)), "array<long>")))
        .select(F.col("fingerprint").alias("a"), F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
        .select("a", F.min("a").over(Window.partitionBy("middle")).alias("b"))
        .where("a != b")
        .distinct()
    )
    return components(small.union(large))


def group_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_distance: int = 4,
    blocks: int = 6, bucket_limit: int = 2048,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (signed long) and ``component_id``.

    ``component_id`` is the smallest id among all documents that links reach from this one, itself
    included. Equal fingerprints are linked, so texts without words form one group. Repeated ids stay as
    repeated rows; null ids get a group but never name one. An empty frame gives an empty result.
    """
    prints = saved(docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle).alias("fingerprint")), "prints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct")
    linked = linked_fingerprints(distinct.select("fingerprint"), max_distance, blocks, bucket_limit)
    rooted = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    rooted = saved(rooted, "rooted")
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without near-duplicates: of each group one row with the smallest id stays.

    Rows are told apart by a key of their own, so ids may repeat or be null; a row with a null id stays
    only where its whole group has none.
    """
    key = free_name(docs, "row_key")
    rows = saved(docs.withColumn(key, F.monotonically_increasing_id()), "rows")  # saved, as a second run may number rows anew
    order = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col(key).alias("key"))
    groups = group_documents(rows.select(order.alias("row"), F.col(text_col).alias("text")), "row", "text", **options)
    first = groups.where("row.key = component_id.key").select(F.col("row.key").alias(key))
    return rows.join(first, key, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
