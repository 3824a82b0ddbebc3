"""Row de-duplication: whole-row distinct, one row per key, latest version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row de-duplication; NULLs compare equal."""
    return df.distinct()


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Any one row per key, for inputs whose rows with equal keys are copies.

    A hash aggregate with map-side combining, so a key repeated in a third
    of the rows is reduced before the shuffle.
    """
    return df.dropDuplicates(list(keys))


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """The row with the greatest values in the columns ``order`` per key, columns unchanged.

    ``order`` is compared lexicographically as a struct, NULL being smallest;
    all remaining columns are appended to it so the pick is deterministic even
    among rows that tie on ``order``.  Each column is carried once.  ``extra`` adds aggregate columns over each key's
    rows (for example a version count).  One aggregation with partial
    combining; no window, no sort of the whole input.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    compared = [*order, *(c for c in rest if c not in order)]
    aggs = [F.max(F.struct(*compared)).alias("_latest")]
    aggs += [col.alias(name) for name, col in (extra or {}).items()]
    picked = df.groupBy(*keys).agg(*aggs)
    return picked.select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in rest], *(extra or {}).keys()
    )
