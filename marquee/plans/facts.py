"""Transaction facts: one row per current rental and one per payment.

Natural ids are swapped for surrogate keys by equi-joins to two-column
projections of the dimensions.  Catalyst and AQE pick broadcast or
sort-merge per join from the measured sizes; AQE splits a skewed key (the
bulk customer account) across tasks.  Payments without a rental id are kept
out of the rental lookup, so a mass of NULL keys never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.calendar import calendar_days, date_key, days_overdue, elapsed_days
from marquee.plans import STRICT
from marquee.plans.dimensions import OPEN_RETURN_KEY, _check_profile

FACT_RENTAL_COLUMNS = [
    "rental_id", "date_key_rental", "date_key_return", "customer_key", "film_key", "store_key",
    "staff_key", "rental_duration_days", "expected_duration_days", "days_overdue",
    "is_late_return", "is_returned", "rental_count",
]
FACT_PAYMENT_COLUMNS = [
    "payment_id", "date_key", "customer_key", "staff_key", "store_key", "film_key", "rental_id",
    "payment_amount", "payment_count",
]


def fact_rental(
    rentals: DataFrame,
    inventory: DataFrame,
    customers: DataFrame,
    films: DataFrame,
    stores: DataFrame,
    staff: DataFrame,
    profile: str,
) -> DataFrame:
    """Rental fact over current rentals and the dimensions of one profile.

    A rental is kept only when its copy exists and customer, film, store (the
    copy's) and staff all resolve to keys.  ``strict`` also drops a missing
    rental date, counts calendar days and leaves lateness NULL while out;
    ``lenient`` floors elapsed 24-hour periods and marks open rentals on time.
    """
    _check_profile(profile)
    r = rentals
    if profile == STRICT:
        r = r.where(F.col("rental_date").isNotNull())
    joined = (
        r.select("rental_id", "rental_date", "return_date", "inventory_id", "customer_id", "staff_id")
        .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
        .join(films.select("film_id", "film_key", "rental_duration_days"), "film_id")
        .join(stores.select("store_id", "store_key"), "store_id")
        .join(customers.select("customer_id", "customer_key"), "customer_id")
        .join(staff.select("staff_id", "staff_key"), "staff_id")
    )
    if profile == STRICT:
        duration = F.when(
            F.col("return_date").isNotNull(), calendar_days(F.col("return_date"), F.col("rental_date"))
        )
    else:
        duration = elapsed_days(F.col("return_date"), F.col("rental_date"))
    expected = F.col("rental_duration_days")
    with_duration = joined.withColumn("_duration", duration.cast("int"))
    d = F.col("_duration")
    late = (d > expected).cast("int")
    if profile == STRICT:
        late = F.when(d.isNotNull(), late)
    else:
        late = F.coalesce(late, F.lit(0))
    return with_duration.select(
        "rental_id",
        date_key(F.col("rental_date")).alias("date_key_rental"),
        F.coalesce(date_key(F.col("return_date")), F.lit(OPEN_RETURN_KEY)).alias("date_key_return"),
        "customer_key",
        "film_key",
        "store_key",
        "staff_key",
        d.alias("rental_duration_days"),
        expected.cast("int").alias("expected_duration_days"),
        days_overdue(d, expected).cast("int").alias("days_overdue"),
        late.cast("int").alias("is_late_return"),
        F.col("return_date").isNotNull().cast("int").alias("is_returned"),
        F.lit(1).alias("rental_count"),
    )


def _with_rental_film(
    payments: DataFrame, rentals: DataFrame, inventory: DataFrame, films: DataFrame
) -> DataFrame:
    """Add ``copy_store_id`` and ``film_key`` of each payment's current rental.

    Payments with a NULL rental id skip the lookup and get NULLs; the rest
    are outer-joined on rental_id to a rental -> copy -> film projection.
    """
    lookup = (
        rentals.select("rental_id", "inventory_id")
        .join(inventory.select("inventory_id", "film_id", F.col("store_id").alias("copy_store_id")), "inventory_id")
        .join(films.select("film_id", "film_key"), "film_id", "left")
        .select("rental_id", "copy_store_id", "film_key")
    )
    with_rental = payments.where(F.col("rental_id").isNotNull()).join(lookup, "rental_id", "left")
    without_rental = payments.where(F.col("rental_id").isNull()).select(
        "*",
        F.lit(None).cast("long").alias("copy_store_id"),
        F.lit(None).cast("long").alias("film_key"),
    )
    return with_rental.unionByName(without_rental)


def fact_payment(
    payments: DataFrame,
    rentals: DataFrame,
    inventory: DataFrame,
    customers: DataFrame,
    films: DataFrame,
    stores: DataFrame,
    staff: DataFrame,
    profile: str,
) -> DataFrame:
    """Payment fact; ``payments`` holds each payment_id once.

    ``strict`` books a payment at the staff member's store and drops payments
    whose customer, staff member or store is unknown.  ``lenient`` books it at
    the rented copy's store, else the staff member's, and drops only unknown
    customers.  The film comes from the payment's current rental in both.
    """
    _check_profile(profile)
    base = payments.select("payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date")
    base = base.join(customers.select("customer_id", "customer_key"), "customer_id")
    staff_cols = staff.select("staff_id", "staff_key", F.col("store_id").alias("staff_store_id"))
    if profile == STRICT:
        base = base.join(staff_cols, "staff_id").withColumn("_store_id", F.col("staff_store_id"))
        base = _with_rental_film(base, rentals, inventory, films)
        base = base.join(stores.select(F.col("store_id").alias("_store_id"), "store_key"), "_store_id")
    else:
        base = _with_rental_film(base.join(staff_cols, "staff_id", "left"), rentals, inventory, films)
        base = base.withColumn("_store_id", F.coalesce(F.col("copy_store_id"), F.col("staff_store_id")))
        base = base.join(stores.select(F.col("store_id").alias("_store_id"), "store_key"), "_store_id", "left")
    return base.select(
        "payment_id",
        date_key(F.col("payment_date")).alias("date_key"),
        "customer_key",
        "staff_key",
        "store_key",
        "film_key",
        "rental_id",
        F.col("amount").cast("decimal(12,2)").alias("payment_amount"),
        F.lit(1).alias("payment_count"),
    )
