"""Type-2 history of a change feed: every version of an entity with its period of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.dedup import latest_by_key


def customer_history(renter: DataFrame) -> DataFrame:
    """One row per version of each customer, valid from ``valid_from`` until ``valid_to``.

    A version starts when any column but ``last_update`` changes, NULLs
    comparing equal, so a customer who returns to an earlier address gets a
    new version. Deliveries that change nothing extend the running one. Copies
    are merged before the shuffle by customer; both passes over a customer's
    rows share that shuffle.
    """
    values = [c for c in renter.columns if c not in ("customer_id", "last_update")]
    by_time = Window.partitionBy("customer_id").orderBy("last_update")
    delivered = latest_by_key(renter, ["customer_id", "last_update"], [])
    state = F.struct(*values)
    opening = delivered.withColumn("_opens", ~state.eqNullSafe(F.lag(state).over(by_time))).where("_opens")
    return opening.select(
        "customer_id",
        F.row_number().over(by_time).alias("version"),
        F.col("last_update").alias("valid_from"),
        F.lead("last_update").over(by_time).alias("valid_to"),
        F.lead(F.lit(False), 1, True).over(by_time).alias("is_current"),
        *values,
    )
