"""Personal data replaced by pseudonyms of the same format, with SQL functions only.

Card, phone and social security numbers, internet addresses and dates are validated, then permuted by a
keyed Feistel network inside their own format: a card number becomes another valid card number, a date
another date of its century. The permutation is one to one, so equal values stay linked across documents
and different ones stay apart. E-mail addresses and credentials get a keyed token in their place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# One alternative for each kind of value; look-arounds keep matches from starting or ending inside a longer word.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "credential": r"\bAKIA[0-9A-Z]{16}\b"
    r"|(?<=[=\"])(?<=(?i:password|passwd|secret|token|api_key) ?= ?\"?)[A-Za-z0-9+/_-]{12,}+",
    "date": r"(?<![\w.-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4})(?![\w-])(?!\.\d)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w])(?!\.\d)",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def _number(digits: Column, start: int | Column, length: int | Column) -> Column:
    part = digits.substr(start if isinstance(start, Column) else F.lit(start), length if isinstance(length, Column) else F.lit(length))
    return F.coalesce(part.try_cast("long"), F.lit(0).cast("long"))


def _padded(value: Column, width: int | Column) -> Column:
    return F.lpad(value.cast("string"), width, "0")


def _luhn_sum(digits: Column) -> Column:
    """Sum of the digits in Luhn's way, where the last one counts once."""
    n = F.length(digits)

    def weight(i: Column) -> Column:
        d = _number(digits, i, 1)
        double = (n - i) % 2 == 1
        return F.when(double & (d > 4), 2 * d - 9).when(double, 2 * d).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0).cast("long"), lambda s, i: s + weight(i))


def _date(value: Column) -> Column:
    return F.coalesce(F.try_to_date(value, "yyyy-MM-dd"), F.try_to_date(value, "dd.MM.yyyy"))


def _century_start(day: Column) -> Column:
    return F.make_date((F.year(day) / 100).cast("int") * 100, F.lit(1), F.lit(1))


def _halves(kind: str, value: Column) -> Column:
    """A value as two numbers with the sizes of their ranges, or null if it is not a valid one of its kind.

    The ranges' product is the number of values in the format, so the network cannot leave it.
    """
    digits = F.regexp_replace(value, r"\D", "")

    def halves(left, right, lefts, rights, valid) -> Column:
        names = ("left", "right", "lefts", "rights")
        columns = [(x if isinstance(x, Column) else F.lit(x)).cast("long").alias(n) for n, x in zip(names, (left, right, lefts, rights))]
        return F.when(valid, F.struct(*columns))

    if kind == "card":  # the first digit names the issuer, the last is the check digit
        inner = F.length(digits) - 2
        half = (inner / 2).cast("int")
        power = lambda n: F.pow(F.lit(10.0), n).cast("long")
        return halves(_number(digits, F.lit(2), half), _number(digits, half + 2, inner - half), power(half), power(inner - half), _luhn_sum(digits) % 10 == 0)
    if kind == "phone":  # with any area and exchange code, as texts do not keep to those in use
        own = F.right(digits, F.lit(10))
        return halves(_number(own, 1, 3), _number(own, 4, 7), 1_000, 10_000_000, F.lit(True))
    if kind == "social":  # areas 1 to 899 but 666, groups from 1, serial numbers from 1
        area, group, serial = _number(digits, 1, 3), _number(digits, 4, 2), _number(digits, 6, 4)
        valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
        return halves(area - F.when(area < 666, 1).otherwise(2), (group - 1) * 9_999 + serial - 1, 898, 99 * 9_999, valid)
    if kind == "address":
        parts = F.transform(F.split(value, r"\."), lambda x: x.try_cast("long"))
        valid = F.forall(parts, lambda x: x <= 255)
        return halves(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], 65_536, 65_536, valid)
    # Dates: a century has 36,524 days, or 36,525 if its first year is a leap year.
    day = _date(value)
    start = _century_start(day)
    leap = F.datediff(F.add_months(start, 1200), start) == 36_525
    rights = F.when(leap, 487).otherwise(397)
    ordinal = F.datediff(day, start)
    return halves((ordinal / rights).cast("int"), ordinal % rights, F.when(leap, 75).otherwise(92), rights, day.isNotNull() & (F.year(day) >= 1))


def _permuted(halves: Column, kind: str, key: Column) -> Column:
    """The two numbers after all rounds; each adds a keyed hash of one half to the other, modulo its range."""

    def step(h: Column, i: Column) -> Column:
        even = i % 2 == 0
        known = F.when(even, h["right"]).otherwise(h["left"])
        digest = F.sha2(F.concat_ws(":", key, F.lit(kind), h["lefts"], h["rights"], i, known).cast("binary"), 256)
        add = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        return F.struct(
            F.when(even, (h["left"] + add % h["lefts"]) % h["lefts"]).otherwise(h["left"]).alias("left"),
            F.when(even, h["right"]).otherwise((h["right"] + add % h["rights"]) % h["rights"]).alias("right"),
            h["lefts"].alias("lefts"),
            h["rights"].alias("rights"),
        )

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, step)


def _in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, its other characters as they are."""
    places = F.sequence(F.lit(1), F.length(value))

    def put(text: Column, i: Column) -> Column:
        char = value.substr(i, F.lit(1))
        seen = F.length(F.regexp_replace(text, r"\D", ""))
        return F.concat(text, F.when(char.rlike(r"\d"), digits.substr(seen + 1, F.lit(1))).otherwise(char))

    return F.aggregate(places, F.lit(""), put)


def _rendered(kind: str, value: Column, h: Column) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    if kind == "card":
        inner = F.length(digits) - 2
        half = (inner / 2).cast("int")
        body = F.concat(digits.substr(F.lit(1), F.lit(1)), _padded(h["left"], half), _padded(h["right"], inner - half))
        check = (10 - _luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
        return _in_format(value, F.concat(body, check.cast("string")))
    if kind == "phone":
        country = digits.substr(F.lit(1), F.length(digits) - 10)
        return _in_format(value, F.concat(country, _padded(h["left"], 3), _padded(h["right"], 7)))
    if kind == "social":
        area = h["left"] + F.when(h["left"] < 665, 1).otherwise(2)
        group, serial = (h["right"] / 9_999).cast("long") + 1, h["right"] % 9_999 + 1
        return _in_format(value, F.concat(_padded(area, 3), _padded(group, 2), _padded(serial, 4)))
    if kind == "address":
        return F.concat_ws(".", *[x.cast("string") for half in (h["left"], h["right"]) for x in (F.shiftright(half, 8), half % 256)])
    moved = F.date_add(_century_start(_date(value)), (h["left"] * h["rights"] + h["right"]).cast("int"))
    return F.when(value.contains("-"), F.date_format(moved, "yyyy-MM-dd")).otherwise(F.date_format(moved, "dd.MM.yyyy"))


def _moved(kind: str, value: Column, key: Column) -> Column:
    """The permuted value, or null for one that is not valid. The lists of one element name a result used often."""
    permuted = F.transform(F.array(_halves(kind, value)), lambda h: F.when(h.isNotNull(), _permuted(h, kind, key)))
    return F.transform(permuted, lambda h: F.when(h.isNotNull(), _rendered(kind, value, h)))[0]


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; a value that is not valid in its format stays as it is."""
    secret = F.lit(key)
    token = lambda n: F.substring(F.sha2(F.concat_ws(":", secret, F.lower(value)).cast("binary"), 256), 1, n)
    out = F.when(value.contains("@"), F.concat(F.lit("user-"), token(16), F.lit("@mail.invalid")))
    for kind in ("date", "social", "phone", "address", "card"):
        out = out.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), F.coalesce(_moved(kind, value, secret), value))
    return out.otherwise(F.concat(F.lit("key-"), token(32)))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in the place of personal data in ``text_col``; all else stays as it is.

    The same ``key`` gives the same pseudonyms in every run, and only who has it can invert the numbers
    and dates. Null and empty texts stay, no row is added, dropped or moved, and other columns are not
    touched, whatever their names.
    """
    text = F.col(text_col)
    gaps, values = F.split(text, _ANY, -1), F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))
    parts = F.zip_with(gaps, F.transform(values, lambda v: pseudonym(v, key)), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    has_any = text.rlike("[0-9@=]") | text.contains("AKIA")  # every pattern needs one of these
    return docs.withColumn(text_col, F.when(has_any, F.array_join(parts, "")).otherwise(text))
