"""Top-k with a deterministic tie-break and a 1..k rank column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` numbering them 1..k.

    ``order`` must end in a unique tie-break.  The limit is planned as a
    distributed take-ordered (a bounded heap per partition); the rank window
    then runs over at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
