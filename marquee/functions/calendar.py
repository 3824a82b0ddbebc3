"""Calendar attributes, date keys and rental durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def date_key(ts: Column) -> Column:
    """Integer ``yyyymmdd`` of a date or timestamp; NULL stays NULL."""
    d = F.to_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(d: Column) -> dict[str, Column]:
    """The calendar attributes of a date, in dimension column order.

    ``day_of_week`` counts 1 = Sunday to 7 = Saturday; names are full English.
    """
    return {
        "date_key": date_key(d),
        "full_date": d,
        "day_of_week": F.dayofweek(d),
        "day_name": F.date_format(d, "EEEE"),
        "day_of_month": F.dayofmonth(d),
        "month_number": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d),
        "year": F.year(d),
        "is_weekend": F.dayofweek(d).isin(1, 7).cast("int"),
    }


def calendar_days(end: Column, start: Column) -> Column:
    """Calendar dates crossed from ``start`` to ``end``, time of day ignored."""
    return F.datediff(F.to_date(end), F.to_date(start))


def elapsed_days(end: Column, start: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, floored (-1 for minus an hour)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def days_overdue(actual: Column, allowed: Column) -> Column:
    """Days beyond the allowance, at least 0; NULL when ``actual`` is NULL."""
    return F.when(actual.isNotNull(), F.greatest(actual - allowed, F.lit(0)))
