"""Intermediate tables that several consumers read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from marquee.session import scratch_path


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared scratch folder and read it back.

    The work behind it is done once, readers take only the columns they need,
    and a lost executor costs no recomputation.
    """
    path = scratch_path(df.sparkSession, "staging", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
