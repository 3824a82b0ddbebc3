"""Current state of the two change feeds.

``rental`` and ``renter`` deliver a row each time an entity changes; the row
with the greatest ``last_update`` is the current version.  Everything
downstream that speaks of "current rentals" or "current customers" reads
these frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.dedup import latest_by_key

RENTAL_COLUMNS = [
    "rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id",
    "last_update",
]


# The greatest of these is the current version: the newest; on a tie a returned row (NULL is smallest), then the later return.
RENTAL_VERSION_ORDER = ["last_update", "return_date"]


def current_rentals(rental: DataFrame, with_versions: bool = False) -> DataFrame:
    """One row per rental_id: its latest version, all columns unchanged.

    Exact repeats collapse; late rows (old rental_date, new last_update)
    update their rental like any other.  ``with_versions`` adds
    ``versions``, the number of delivered rows for the id.
    """
    extra = {"versions": F.count(F.lit(1))} if with_versions else None
    latest = latest_by_key(rental, ["rental_id"], RENTAL_VERSION_ORDER, extra)
    cols = RENTAL_COLUMNS + (["versions"] if with_versions else [])
    return latest.select(*cols)


def current_customers(renter: DataFrame) -> DataFrame:
    """One row per customer_id: the version with the greatest last_update (type-1 history)."""
    return latest_by_key(renter, ["customer_id"], ["last_update"]).select(*renter.columns)


def distinct_payments(payment: DataFrame) -> DataFrame:
    """Each payment_id once; rows sharing a payment_id are exact copies."""
    return payment.dropDuplicates(["payment_id"])
