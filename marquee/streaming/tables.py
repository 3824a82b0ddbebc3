"""Snapshot tables with a commit log, for state that must survive restarts."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("high_water", T.TimestampNTZType(), True),
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("committed_at", T.TimestampNTZType(), False),
    T.StructField("location", T.StringType(), True),
])


@dataclass(frozen=True)
class Commit:
    version: int
    high_water: dt.datetime | None
    batch_id: int | None
    location: str | None = None


class VersionedTable:
    """A table kept as numbered snapshots in fresh folders plus a commit log ``<path>/_commits``.

    A snapshot becomes visible only after its commit record is written; a
    snapshot left without a commit by a stop is simply never read.  Nothing
    is overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.path}/_commits")
        except AnalysisException:
            return None

    def latest(self) -> Commit | None:
        """The newest commit record, or None for a table never committed."""
        log = self._commits()
        if log is None:
            return None
        row = log.orderBy(F.desc("version")).limit(1).collect()
        if not row:
            return None
        r = row[0]
        return Commit(r.version, r.high_water, r.batch_id, r.location)

    def has_batch(self, batch_id: int) -> bool:
        """True when a micro-batch with this id has already been committed."""
        log = self._commits()
        return log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def read(self, version: int | None = None) -> DataFrame | None:
        """The committed snapshot (the newest unless ``version`` is given), or None."""
        log = self._commits()
        if log is None:
            return None
        if version is not None:
            log = log.where(F.col("version") == version)
        row = log.where(F.col("location").isNotNull()).orderBy(F.desc("version"), F.desc("committed_at")).limit(1).collect()
        return self.spark.read.parquet(row[0].location) if row else None

    def commit(
        self, df: DataFrame, version: int, high_water: dt.datetime | None = None, batch_id: int | None = None
    ) -> None:
        """Write ``df`` as snapshot ``version`` into a fresh folder, then record the commit."""
        location = f"{self.path}/v={version}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(location)
        record = self.spark.createDataFrame(
            [(version, high_water, batch_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), location)],
            _COMMIT_SCHEMA,
        )
        record.coalesce(1).write.mode("append").parquet(f"{self.path}/_commits")


RANGE_COLUMN = "key_range"
GENERATION_COLUMN = "generation"


class KeyRangeTable:
    """A table split into fixed ranges of a numeric key, updated range by range.

    Every update writes the complete new content of the ranges it touches
    into a fresh generation folder (``<path>/generation=<id>/key_range=<r>``)
    and then appends, in one small write, which generation now holds each of
    those ranges (``<path>/_ranges``).  Readers take each range from its
    newest generation: the log names the folders, so superseded files are
    not even listed.  Feeds that mostly add new,
    increasing ids (and update recent ones) touch few ranges per increment,
    so an update costs in proportion to the ranges touched, not to the
    table; nothing is overwritten or deleted, and an update interrupted
    before its ranges are recorded is never read.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, width: int = 1_000_000):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.width = width

    def range_of(self, key: Column | str) -> Column:
        key = F.col(key) if isinstance(key, str) else key
        return F.floor(key / F.lit(self.width)).cast("long")

    def _current(self) -> DataFrame | None:
        """(key_range, generation) of the newest generation of every range."""
        try:
            log = self.spark.read.schema(
                "key_range long, generation string, recorded_at timestamp_ntz"
            ).parquet(f"{self.path}/_ranges")
        except AnalysisException:
            return None
        return log.groupBy(RANGE_COLUMN).agg(
            F.max_by(GENERATION_COLUMN, F.struct("recorded_at", GENERATION_COLUMN)).alias(GENERATION_COLUMN)
        )

    def _stored(self, ranges: DataFrame | None = None) -> DataFrame | None:
        current = self._current()
        if current is None:
            return None
        if ranges is not None:
            current = current.join(ranges, RANGE_COLUMN, "left_semi")
        folders = [
            f"{self.path}/{GENERATION_COLUMN}={r[GENERATION_COLUMN]}/{RANGE_COLUMN}={r[RANGE_COLUMN]}" for r in current.collect()
        ]
        return self.spark.read.parquet(*folders) if folders else None

    def read(self) -> DataFrame | None:
        return self._stored()

    def rows_in_ranges_of(self, keys: DataFrame) -> DataFrame | None:
        """Stored rows in the ranges holding any key of ``keys`` (a frame with the key column)."""
        ranges = keys.select(self.range_of(self.key).alias(RANGE_COLUMN)).distinct()
        return self._stored(ranges)

    def replace_ranges(self, content: DataFrame) -> DataFrame:
        """Make ``content`` the complete new content of every range it holds rows for.

        The content is checkpointed first (it usually reads the ranges it
        replaces); the checkpointed frame is returned for further use.
        """
        generation = dt.datetime.now(dt.timezone.utc).strftime("g%Y%m%dT%H%M%S%f") + uuid.uuid4().hex[:8]
        staged = content.withColumn(RANGE_COLUMN, self.range_of(self.key)).checkpoint(eager=True)
        (
            staged.repartition(RANGE_COLUMN)
            .write.mode("errorifexists")
            .partitionBy(RANGE_COLUMN)
            .parquet(f"{self.path}/{GENERATION_COLUMN}={generation}")
        )
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        staged.select(RANGE_COLUMN).distinct().select(
            RANGE_COLUMN, F.lit(generation).alias(GENERATION_COLUMN),
            F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz").alias("recorded_at"),
        ).repartition(1).write.mode("append").parquet(f"{self.path}/_ranges")
        return staged.drop(RANGE_COLUMN)


class ProgressLog:
    """Append-only record of processed increments: high-water mark and micro-batch id."""

    def __init__(self, spark: SparkSession, path: str):
        self.log = VersionedTable(spark, path)

    def latest(self) -> Commit | None:
        return self.log.latest()

    def has_batch(self, batch_id: int) -> bool:
        return self.log.has_batch(batch_id)

    def record(self, high_water: dt.datetime | None = None, batch_id: int | None = None) -> None:
        last = self.latest()
        version = (last.version + 1) if last else 1
        record = self.log.spark.createDataFrame(
            [(version, high_water, batch_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), None)],
            _COMMIT_SCHEMA,
        )
        record.coalesce(1).write.mode("append").parquet(f"{self.log.path}/_commits")
