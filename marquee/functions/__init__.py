"""Column expressions used by the builders, all built-in Spark functions.

Nothing here is a Python UDF: every helper returns a ``Column`` that stays
inside whole-stage code generation.
"""

from marquee.functions.calendar import (
    calendar_columns,
    calendar_days,
    date_key,
    days_overdue,
    elapsed_days,
)
from marquee.functions.measures import rounded_ratio, to_cents
from marquee.functions.text import (
    capitalize,
    full_name,
    parse_number,
    parse_timestamp,
    strip_ws,
    title_case,
    trim_spaces,
)

__all__ = [
    "calendar_columns", "calendar_days", "date_key", "days_overdue", "elapsed_days",
    "rounded_ratio", "to_cents",
    "capitalize", "full_name", "parse_number", "parse_timestamp", "strip_ws", "title_case", "trim_spaces",
]
