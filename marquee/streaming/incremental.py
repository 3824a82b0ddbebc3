"""Incremental merges driven by the ``last_update`` high-water mark.

Each call reads only source rows newer than the last processed
``last_update`` (a filter Spark pushes into the Parquet scan), merges them
into persistent state kept in key ranges (:class:`KeyRangeTable`), rewrites
only the ranges the increment touches, and then records the new mark.
Feeds arrive in ``last_update`` order, so rows at or below the mark were
seen before.  Every rewrite recomputes a range completely from its stored
rows plus the increment, so applying an increment twice, or again after a
stop between the rewrite and the mark, gives the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.plans import STRICT
from marquee.plans.current import current_customers, current_rentals, distinct_payments
from marquee.plans.facts import fact_payment, fact_rental
from marquee.streaming.tables import KeyRangeTable, ProgressLog


def _wall_clock(time: dt.datetime) -> Column:
    """The time as a literal without a zone; a plain literal would go through the process's own zone."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def _window(feed: DataFrame, after: dt.datetime | None, upto: dt.datetime | None) -> DataFrame:
    rows = feed
    if after is not None:
        rows = rows.where(F.col("last_update") > _wall_clock(after))
    if upto is not None:
        rows = rows.where(F.col("last_update") <= _wall_clock(upto))
    return rows


def _newest(rows: DataFrame) -> dt.datetime | None:
    return rows.agg(F.max("last_update")).first()[0]


def merged_ranges(table: KeyRangeTable, increment: DataFrame, reduce) -> DataFrame:
    """Complete new content of the ranges ``increment`` touches: stored rows plus new versions, reduced."""
    stored = table.rows_in_ranges_of(increment.select(table.key))
    return reduce(increment if stored is None else stored.unionByName(increment))


class LatestStateTable:
    """A persistent current-state table (latest version per key) fed by a change feed."""

    def __init__(self, table: KeyRangeTable, log: ProgressLog, reduce):
        self.table = table
        self.log = log
        self.reduce = reduce

    def apply(self, feed: DataFrame, upto: dt.datetime | None = None) -> DataFrame:
        """Merge feed rows newer than the stored mark (and not after ``upto``); return the state."""
        last = self.log.latest()
        rows = _window(feed, last.high_water if last else None, upto).select(*feed.columns)
        mark = _newest(rows)
        if mark is not None:
            self.table.replace_ranges(merged_ranges(self.table, rows, self.reduce))
            self.log.record(high_water=mark)
        current = self.table.read()
        return current if current is not None else self.reduce(feed.limit(0))


def rental_state_table(table: KeyRangeTable, log: ProgressLog) -> LatestStateTable:
    """Current rentals by rental_id (latest last_update; on a tie the returned version)."""
    return LatestStateTable(table, log, current_rentals)


def customer_state_table(table: KeyRangeTable, log: ProgressLog) -> LatestStateTable:
    """Current customers by customer_id, older versions overwritten (type-1 history)."""
    return LatestStateTable(table, log, current_customers)


def payment_state_table(table: KeyRangeTable, log: ProgressLog) -> LatestStateTable:
    """Each payment once, by payment_id."""
    return LatestStateTable(table, log, distinct_payments)


class RentalFactUpdater:
    """Keeps the strict rental fact current from the rental feed.

    The state holds current rentals with their source ids. Surrogate keys are
    looked up when the fact is read, so it follows the dimensions when a
    rebuild numbers them anew.
    """

    def __init__(self, rentals: LatestStateTable, dims: dict[str, DataFrame], inventory: DataFrame):
        self.rentals = rentals
        self.dims = dims
        self.inventory = inventory

    def apply(self, feed: DataFrame, upto: dt.datetime | None = None) -> DataFrame:
        d = self.dims
        return fact_rental(
            self.rentals.apply(feed, upto), self.inventory,
            d["dim_customer"], d["dim_film"], d["dim_store"], d["dim_staff"], STRICT,
        )


class PaymentFactUpdater:
    """Keeps the strict payment fact current from the rental and the payment feed.

    Each feed has its own state and its own mark, so either may run ahead of
    the other. Keys and films are looked up when the fact is read: a payment
    that arrived before its rental has its film as soon as the rental is there.
    """

    def __init__(
        self, rentals: LatestStateTable, payments: LatestStateTable, dims: dict[str, DataFrame], inventory: DataFrame
    ):
        self.rentals = rentals
        self.payments = payments
        self.dims = dims
        self.inventory = inventory

    def apply(self, rental_feed: DataFrame, payment_feed: DataFrame, upto: dt.datetime | None = None) -> DataFrame:
        d = self.dims
        return fact_payment(
            self.payments.apply(payment_feed, upto), self.rentals.apply(rental_feed, upto), self.inventory,
            d["dim_customer"], d["dim_film"], d["dim_store"], d["dim_staff"], STRICT,
        )
