"""Text cleaning: trimming, stripping, capitalisation and name assembly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of letters of any script, or a run of anything else.
_RUNS = r"(\p{L}+|[^\p{L}]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters (U+0020) only; tabs stay."""
    return F.trim(_col(c))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind, tabs included."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def capitalize(c: Column | str) -> Column:
    """First character upper case, all the rest lower case: 'MARY-ANN' -> 'Mary-ann'."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(c.substr(F.lit(2), F.length(c))))


def title_case(c: Column | str) -> Column:
    """Strip outer white space, then capitalise every maximal run of letters.

    'O'NEIL' gives 'O'Neil' and 'MARY-ANN' gives 'Mary-Ann'.  The text is split
    into alternating letter and non-letter runs, letter runs are capitalised
    and the runs joined again; NULL stays NULL.
    """
    stripped = strip_ws(c)
    runs = F.regexp_extract_all(stripped, F.lit(_RUNS), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"), capitalize(r)).otherwise(r),
    )
    return F.when(stripped.isNotNull(), F.array_join(fixed, ""))


def full_name(first: Column, last: Column) -> Column:
    """'first last'; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def parse_timestamp(c: Column | str, fmt: str | None = None) -> Column:
    """Text to a zone-less timestamp; unparseable text becomes NULL instead of failing the job."""
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit(fmt)) if fmt else F.try_to_timestamp(c)
    return parsed.cast("timestamp_ntz")


def parse_number(c: Column | str, dtype: str = "decimal(12,2)") -> Column:
    """Text to a number; unparseable text becomes NULL instead of failing the job."""
    return _col(c).try_cast(dtype)
