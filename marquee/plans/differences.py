"""What the choice of rules changes: rentals on which the two rental facts disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rental_rule_differences(strict: DataFrame, lenient: DataFrame) -> DataFrame:
    """Rentals present in only one fact, or differing in duration, overdue days or lateness.

    A full outer join on rental_id; NULLs compare equal.
    """
    s = strict.select(
        "rental_id", F.lit(True).alias("in_strict"), F.col("rental_duration_days").alias("strict_duration"),
        F.col("days_overdue").alias("s_over"), F.col("is_late_return").alias("strict_late"),
    )
    l_ = lenient.select(
        "rental_id", F.lit(True).alias("in_lenient"), F.col("rental_duration_days").alias("lenient_duration"),
        F.col("days_overdue").alias("l_over"), F.col("is_late_return").alias("lenient_late"),
    )
    both = s.join(l_, "rental_id", "full")
    differs = (
        F.col("in_strict").isNull() | F.col("in_lenient").isNull()
        | ~F.col("strict_duration").eqNullSafe(F.col("lenient_duration"))
        | ~F.col("s_over").eqNullSafe(F.col("l_over"))
        | ~F.col("strict_late").eqNullSafe(F.col("lenient_late"))
    )
    return both.where(differs).select(
        "rental_id",
        F.coalesce("in_strict", F.lit(False)).alias("in_strict"),
        F.coalesce("in_lenient", F.lit(False)).alias("in_lenient"),
        "strict_duration", "lenient_duration", "strict_late", "lenient_late",
    )
