"""Quarantine: split delivered rows into clean ones and rejects with a reason.

Checks run in a fixed order and the first failing one names the reason;
clean rows carry a NULL reason.  Parent lookups are outer joins to distinct
id projections, so each check is one join no matter how many rows share a
parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.plans.current import current_rentals
from marquee.plans.outputs import OutputStore


def _known(df: DataFrame, column: str, flag: str) -> DataFrame:
    return df.select(column).where(F.col(column).isNotNull()).distinct().withColumn(flag, F.lit(True))


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, failed in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def classify_payments(payment: DataFrame, renter: DataFrame, staff: DataFrame, rental: DataFrame) -> DataFrame:
    """Each distinct payment with ``copies`` (rows delivered) and its first failing check.

    Reasons in order: nonpositive_amount, unknown_customer, unknown_staff,
    unknown_rental (a rental id not NULL and never delivered).  Columns of
    the payment are kept so clean rows can be passed on.
    """
    grouped = payment.groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in payment.columns if c != "payment_id"],
    )
    joined = (
        grouped.join(_known(renter, "customer_id", "_customer"), "customer_id", "left")
        .join(_known(staff, "staff_id", "_staff"), "staff_id", "left")
    )
    with_rental = joined.where(F.col("rental_id").isNotNull()).join(
        _known(rental, "rental_id", "_rental"), "rental_id", "left"
    )
    without_rental = joined.where(F.col("rental_id").isNull()).withColumn("_rental", F.lit(True))
    checked = with_rental.unionByName(without_rental)
    reason = _first_reason([
        ("nonpositive_amount", F.col("amount") <= 0),
        ("unknown_customer", F.col("_customer").isNull()),
        ("unknown_staff", F.col("_staff").isNull()),
        ("unknown_rental", F.col("_rental").isNull()),
    ])
    return checked.select(*payment.columns, "copies", reason.alias("reason"))


def classify_rentals(rental: DataFrame, inventory: DataFrame, renter: DataFrame, staff: DataFrame) -> DataFrame:
    """Each current rental with ``versions`` (rows delivered) and its first failing check.

    Reasons in order: missing_rental_date, return_before_rental,
    unknown_inventory, unknown_customer, unknown_staff.  Open rentals are clean.
    """
    rentals = current_rentals(rental, with_versions=True)
    checked = (
        rentals.join(_known(inventory, "inventory_id", "_copy"), "inventory_id", "left")
        .join(_known(renter, "customer_id", "_customer"), "customer_id", "left")
        .join(_known(staff, "staff_id", "_staff"), "staff_id", "left")
    )
    reason = _first_reason([
        ("missing_rental_date", F.col("rental_date").isNull()),
        ("return_before_rental", F.col("return_date") < F.col("rental_date")),
        ("unknown_inventory", F.col("_copy").isNull()),
        ("unknown_customer", F.col("_customer").isNull()),
        ("unknown_staff", F.col("_staff").isNull()),
    ])
    cols = [c for c in rental.columns]
    return checked.select(*cols, "versions", reason.alias("reason"))


def write_split(classified: DataFrame, store: OutputStore, drop: list[str]) -> None:
    """Publish clean rows (reason NULL) as ``clean`` and rejected rows with their reason as ``quarantined``."""
    store.publish({
        "clean": classified.where(F.col("reason").isNull()).drop("reason", *drop),
        "quarantined": classified.where(F.col("reason").isNotNull()),
    })
