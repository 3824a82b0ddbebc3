"""Nearest vectors by multi-index hashing of learned binary codes.

A rotation is learned on a bounded sample so that the signs of the rotated coordinates keep neighbours
close. The code's bits are split into substrings, each of which is an index. Two codes within a Hamming
radius agree in at least one substring up to that substring's share of the radius, so probing the buckets
near each substring of a query finds every code within the radius. What is found is ranked by the exact
distance of the vectors. The radius is measured on the sample, and grows for a query that finds too few.

Rows are dealt into shards of a bounded size, queries into blocks; a task works on one of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PARTS = 4  # substrings of 16 bits


def _usable(vector: Column, size: int) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0)


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(flat), -1)


class Codes:
    """64-bit codes: signs of centred vectors, turned by an iterative quantization of their main axes."""

    def __init__(self, sample: np.ndarray, neighbours: int, seed: int = 0, steps: int = 30):
        rng = np.random.default_rng(seed)
        self.mean = sample.mean(0)
        centred = sample - self.mean
        axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :64]
        # Fewer dimensions than bits: further random directions fill the code.
        spare = rng.normal(size=(sample.shape[1], 64 - axes.shape[1]))
        turn = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
        flat = centred @ axes
        for _ in range(steps):
            left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
            turn = (left @ right).T
        self.axes = np.hstack([axes @ turn, spare])
        self.radius = self._radius(sample, neighbours)

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.mean) @ self.axes > 0, axis=1, bitorder="little").view("<u8")[:, 0]

    def _radius(self, sample: np.ndarray, neighbours: int, share: float = 0.98) -> int:
        """Radius that holds this share of the neighbours that sampled vectors have in the sample.

        In all rows neighbours are closer than in a sample, so there it holds more.
        """
        codes, far = self(sample), []
        for i in range(min(len(sample), 300)):
            distance = ((sample - sample[i]) ** 2).sum(1)
            distance[i] = np.inf
            near = np.argsort(distance, kind="stable")[: min(neighbours, len(sample) - 1)]
            far += np.bitwise_count(codes[near] ^ codes[i]).tolist()
        return int(np.quantile(far, share)) if far else 64


class _Index:
    """The rows of a shard, sorted by each substring of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray):
        self.ids, self.vectors, self.codes = ids, vectors, codes
        self.tables = []
        for k in range(PARTS):
            part = (codes >> np.uint64(16 * k)).astype(np.uint16)
            order = np.argsort(part, kind="stable")
            values, starts = np.unique(part[order], return_index=True)
            self.tables.append((order, values, np.append(starts, len(order))))

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Places of all rows whose codes differ from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), bool)
        for k, (order, values, starts) in enumerate(self.tables):
            own = np.uint16((int(code) >> (16 * k)) & 0xFFFF)
            near = np.bitwise_count(values ^ own) <= radius // PARTS
            found[order[np.repeat(near, np.diff(starts))]] = True
        places = np.flatnonzero(found)
        return places[np.bitwise_count(self.codes[places] ^ code) <= radius]

    def nearest(self, own: int, vector: np.ndarray, code: np.uint64, radius: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        while True:
            places = self.within(code, radius)
            places = places[self.ids[places] != own]
            if len(places) >= k or radius >= 64:
                break
            radius = min(64, radius + 4)
        distance = np.sqrt(((self.vectors[places] - vector) ** 2).sum(1))
        best = np.lexsort((self.ids[places], distance))[:k]
        return self.ids[places[best]], distance[best]


def search(
    vectors: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
    sample_rows: int = 10_000, shard_rows: int = 8_192, block_rows: int = 8_192,
) -> DataFrame:
    """The ``k`` nearest rows of each row for which ``queries`` holds, the row itself left out.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the Euclidean distance in
    double precision; ties go to the smaller id. Every row is indexed; only the rotation and the first
    radius come from a sample of at most ``sample_rows`` rows. Vectors take part if they have the most
    common length and finite components that aren't all zero. A row without an id takes no part. Of rows
    that share an id each is a neighbour, but not of one another.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), queries.alias("asks"))
    sizes = rows.where("id is not null and size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    size, count = (common["size"], common["count"]) if common else (1, 0)
    rows = rows.where(F.col("id").isNotNull() & _usable(F.col("vector"), size))
    order = F.xxhash64("id")
    sample = rows.select("vector").where(F.pmod(order, F.lit(max(1, count // sample_rows))) == 0).limit(sample_rows).toArrow() if count else None
    result = f"query_id long, `{id_col}` long, score double"
    if sample is None or not len(sample):
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, `{id_col}` long, score double")
    codes = Codes(_matrix(sample["vector"]), k)

    asking = rows.where("asks")
    shards, blocks = -(-count // shard_rows), -(-asking.count() // block_rows)
    deal = lambda n: F.pmod(order, F.lit(max(1, n)).cast("long"))
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, n) - 1).cast("long")))
    index = rows.select("id", "vector", deal(shards).alias("shard"), spread(blocks).alias("block"))
    asking = asking.select("id", "vector", deal(blocks).alias("block"), spread(shards).alias("shard"))

    def run(asked: pa.Table, indexed: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(asked) and len(indexed):
            own, questions = asked["id"].to_numpy(), _matrix(asked["vector"])
            matrix = _matrix(indexed["vector"])
            shard = _Index(indexed["id"].to_numpy(), matrix, codes(matrix))
            for i, code in enumerate(codes(questions)):
                ids, distance = shard.nearest(own[i], questions[i], code, codes.radius, k)
                found.append((np.full(len(ids), own[i]), ids, distance))
        columns = [np.concatenate([f[c] for f in found]) if found else np.zeros(0, t) for c, t in enumerate((int, int, float))]
        return pa.table({"query_id": columns[0], id_col: columns[1], "score": columns[2]})

    found = asking.groupBy("shard", "block").cogroup(index.groupBy("shard", "block")).applyInArrow(run, result)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", id_col))
    return found.select("query_id", place.alias("rank"), id_col, "score").where(F.col("rank") <= k)
