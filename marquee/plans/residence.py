"""Revenue by the place where customers lived when they paid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.dimensions import UNKNOWN
from marquee.plans.history import customer_history


def valid_at(events: DataFrame, time: str, history: DataFrame, key: str) -> DataFrame:
    """``events`` with the columns of the version that was valid at their ``time``, NULL for unknown keys.

    ``history`` has ``version``, ``valid_from`` and ``valid_to`` (see
    :func:`~marquee.plans.history.customer_history`); its first version also
    counts for events before it.  Periods don't overlap, so every event keeps
    one row; Spark joins on the key and can split a key with many events.
    """
    at = F.col(f"events.{time}")
    begun = (F.col("history.version") == 1) | (F.col("history.valid_from") <= at)
    over = F.coalesce(F.col("history.valid_to") <= at, F.lit(False))
    same = F.col(f"events.{key}") == F.col(f"history.{key}")
    attributes = [c for c in history.columns if c not in (key, "version", "valid_from", "valid_to", "is_current")]
    return events.alias("events").join(history.alias("history"), same & begun & ~over, "left").select(
        "events.*", *[F.col(f"history.{c}") for c in attributes]
    )


def revenue_by_residence(payments: DataFrame, renter: DataFrame, city: DataFrame) -> DataFrame:
    """Payments, paying customers and revenue per city, per country and overall, from one pass.

    Payments are summed up per place and customer first, so the subtotals
    only go over those sums, and a customer who moved counts once in each.
    """
    homes = customer_history(renter).select("customer_id", "version", "valid_from", "valid_to", "city_id")
    placed = valid_at(payments.select("customer_id", "payment_date", "amount"), "payment_date", homes, "customer_id")
    per_customer = (
        placed.groupBy("city_id", "customer_id").agg(F.count("*").alias("payments"), F.sum("amount").alias("revenue"))
        .join(city.select("city_id", "city", "country"), "city_id", "left")
        .select(F.coalesce("country", F.lit(UNKNOWN)).alias("country"), F.coalesce("city", F.lit(UNKNOWN)).alias("city"),
                "customer_id", "payments", "revenue")
    )
    level = F.when(F.grouping("country") == 1, "all").when(F.grouping("city") == 1, "country").otherwise("city")
    totals = per_customer.rollup("country", "city").agg(
        level.alias("level"), F.sum("payments").alias("payments"), F.count_distinct("customer_id").alias("paying_customers"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    )
    return totals.where("payments is not null").select(
        "level", F.coalesce("country", F.lit("")).alias("country"), F.coalesce("city", F.lit("")).alias("city"),
        "payments", "paying_customers", "revenue",
    )
