"""Streaming rollups over the rental and payment feeds (Structured Streaming).

Each rollup is a streaming query with its own checkpoint folder (offsets,
state store), started with the available-now trigger so a call processes
everything that has arrived and stops; the next call resumes from the
checkpoint.  Results are merged by ``foreachBatch``; a replayed micro-batch
id that is already recorded is skipped, and every merge can be repeated
without changing its result, so the sinks are exactly-once.

* daily revenue: Spark's streaming deduplication (state: every payment id
  seen, since a resent payment may arrive any time later) feeds a
  streaming aggregation in update mode; each batch upserts the changed days.
* open rentals per store and rentals per store-hour: a rental's latest
  version can retract an earlier one (a return closes an open rental), so
  each batch merges the feed into rental state kept in key ranges and
  recomputes the partial counts of the ranges it touched; the answer sums
  the partial counts.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.current import current_rentals
from marquee.sources.schemas import SOURCE_SCHEMAS
from marquee.streaming.tables import KeyRangeTable, ProgressLog, VersionedTable


def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path``; file-stream sources need a folder or a glob."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_feed(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a source table's files with its declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_available(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], output_mode: str = "append"
) -> None:
    """Process everything available now through ``handler`` and stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _upsert_groups(result: DataFrame | None, changed: DataFrame, keys: list[str]) -> DataFrame:
    if result is None:
        return changed
    return result.join(changed.select(*keys), keys, "left_anti").unionByName(changed)


def daily_revenue(spark: SparkSession, payment_path: str, table: VersionedTable, checkpoint: str) -> DataFrame:
    """Revenue and distinct payments per payment day; resent payments count once, late rows on their day."""
    feed = read_feed(spark, payment_path, "payment")
    daily = (
        feed.dropDuplicates(["payment_id"])
        .groupBy(F.to_date("payment_date").alias("payment_day"))
        .agg(
            F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
            F.count(F.lit(1)).alias("payments"),
        )
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        last = table.latest()
        merged = _upsert_groups(table.read(last.version) if last else None, batch, ["payment_day"])
        table.commit(merged, (last.version + 1) if last else 1, batch_id=batch_id)

    run_available(daily, checkpoint, merge, output_mode="update")
    current = table.read()
    return current if current is not None else daily_empty(spark)


def daily_empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "payment_day date, total_amount decimal(22,2), payments long")


class RentalRollup:
    """A group count over the latest version of each rental, kept current from the rental feed.

    The rental state lives in key ranges of rental_id; next to it, a table of
    partial counts holds, per key range, the count of each group among that
    range's rentals.  A micro-batch rewrites the state of the ranges it
    touches and recomputes their partial counts from the new state, so a
    return that closes an open rental simply drops out of its range's count.
    The answer is the sum of the partial counts per group: its size is
    groups x ranges, not rentals.  ``contribution`` maps rentals to the group
    columns of the rows they count in.
    """

    def __init__(
        self, state: KeyRangeTable, partials: KeyRangeTable, log: ProgressLog, groups: list[str],
        measure: str, contribution: Callable[[DataFrame], DataFrame],
    ):
        self.state = state
        self.partials = partials
        self.log = log
        self.groups = groups
        self.measure = measure
        self.contribution = contribution

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.has_batch(batch_id):
            return
        batch = batch.persist()
        try:
            stored = self.state.rows_in_ranges_of(batch.select("rental_id"))
            versions = batch if stored is None else stored.unionByName(batch.select(*stored.columns))
            ranges = self.state.replace_ranges(current_rentals(versions))
            start = (self.state.range_of("rental_id") * F.lit(self.state.width)).alias("range_start")
            counted = self.contribution(ranges.withColumn("range_start", start)).groupBy(
                "range_start", *self.groups
            ).agg(F.count(F.lit(1)).alias(self.measure))
            # one placeholder row per touched range, so a range whose groups all vanish is still rewritten
            placeholders = ranges.select(start).distinct().select(
                "range_start",
                *[F.lit(None).cast(t).alias(g) for g, t in zip(self.groups, self._group_types(counted))],
                F.lit(0).cast("long").alias(self.measure),
            )
            self.partials.replace_ranges(counted.unionByName(placeholders))
            self.log.record(batch_id=batch_id)
        finally:
            batch.unpersist()

    def _group_types(self, counted: DataFrame) -> list[str]:
        types = {f.name: f.dataType.simpleString() for f in counted.schema.fields}
        return [types[g] for g in self.groups]

    def result(self) -> DataFrame | None:
        partials = self.partials.read()
        if partials is None:
            return None
        present = F.lit(True)
        for g in self.groups:
            present = present & F.col(g).isNotNull()
        return (
            partials.where(present).groupBy(*self.groups)
            .agg(F.sum(self.measure).cast("long").alias(self.measure))
            .where(F.col(self.measure) > 0)
        )

    def run(self, spark: SparkSession, rental_path: str, checkpoint: str) -> DataFrame | None:
        run_available(read_feed(spark, rental_path, "rental"), checkpoint, self.merge_batch)
        return self.result()


def _rollup_tables(spark: SparkSession, folder: str, width: int) -> tuple[KeyRangeTable, KeyRangeTable, ProgressLog]:
    return (
        KeyRangeTable(spark, f"{folder}/state", "rental_id", width),
        KeyRangeTable(spark, f"{folder}/partials", "range_start", width),
        ProgressLog(spark, f"{folder}/progress"),
    )


def open_rentals_by_store(
    spark: SparkSession, rental_path: str, inventory: DataFrame, folder: str, checkpoint: str,
    width: int = 1_000_000,
) -> DataFrame:
    """Copies currently out per store: latest rental versions with no return and a known copy."""
    copies = inventory.select("inventory_id", "store_id")

    def contribution(rentals: DataFrame) -> DataFrame:
        return rentals.where(F.col("return_date").isNull()).join(copies, "inventory_id").select("range_start", "store_id")

    state, partials, log = _rollup_tables(spark, folder, width)
    rollup = RentalRollup(state, partials, log, ["store_id"], "open_rentals", contribution)
    out = rollup.run(spark, rental_path, checkpoint)
    return out if out is not None else spark.createDataFrame([], "store_id long, open_rentals long")


def hourly_rentals(
    spark: SparkSession, rental_path: str, inventory: DataFrame, folder: str, checkpoint: str,
    width: int = 1_000_000,
) -> DataFrame:
    """Rentals opened per store (the copy's) and hour of rental time; late rows count in their own hour."""
    copies = inventory.select("inventory_id", "store_id")

    def contribution(rentals: DataFrame) -> DataFrame:
        return (
            rentals.where(F.col("rental_date").isNotNull())
            .join(copies, "inventory_id")
            .select(
                "range_start", "store_id",
                F.date_format("rental_date", "yyyy-MM-dd HH:00:00").cast("timestamp_ntz").alias("window_start"),
            )
        )

    state, partials, log = _rollup_tables(spark, folder, width)
    rollup = RentalRollup(state, partials, log, ["store_id", "window_start"], "rentals", contribution)
    out = rollup.run(spark, rental_path, checkpoint)
    return out if out is not None else spark.createDataFrame([], "store_id long, window_start timestamp_ntz, rentals long")
