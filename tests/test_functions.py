"""Column helpers on hand-made values, NULLs and edge cases included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.functions import (
    calendar_days,
    capitalize,
    date_key,
    days_overdue,
    elapsed_days,
    full_name,
    rounded_ratio,
    strip_ws,
    title_case,
    trim_spaces,
)


def test_text_cleaning(spark):
    # made-up names for the test
    rows = [("  O'NEIL\t",), ("MARY-ANN",), ("\tÉLODIE d'ARC  ",), ("",), (None,), ("x2y",)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(
        trim_spaces("s").alias("t"), strip_ws("s").alias("w"), title_case("s").alias("tc"), capitalize(trim_spaces("s")).alias("c")
    ).collect()
    assert [r.t for r in got] == ["O'NEIL\t", "MARY-ANN", "\tÉLODIE d'ARC", "", None, "x2y"]
    assert [r.w for r in got] == ["O'NEIL", "MARY-ANN", "ÉLODIE d'ARC", "", None, "x2y"]
    assert [r.tc for r in got] == ["O'Neil", "Mary-Ann", "Élodie D'Arc", "", None, "X2Y"]
    assert [r.c for r in got] == ["O'neil\t", "Mary-ann", "\télodie d'arc", "", None, "X2y"]


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None)], "a string, b string")
    assert [r[0] for r in df.select(full_name(F.col("a"), F.col("b"))).collect()] == ["A B", None]


def test_durations(spark):
    ts = dt.datetime
    rows = [
        (ts(2023, 1, 1, 23), ts(2023, 1, 5, 1)),
        (ts(2023, 1, 1, 12), ts(2023, 1, 1, 11)),
        (ts(2023, 1, 1, 12), ts(2022, 12, 31, 13)),
        (ts(2023, 1, 1, 12), None),
    ]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    got = df.select(
        calendar_days(F.col("e"), F.col("s")).alias("cal"),
        elapsed_days(F.col("e"), F.col("s")).alias("el"),
        date_key(F.col("s")).alias("k"),
    ).collect()
    assert [r.cal for r in got] == [4, 0, -1, None]
    assert [r.el for r in got] == [3, -1, -1, None]
    assert [r.k for r in got] == [20230101] * 4


def test_days_overdue_keeps_null(spark):
    df = spark.createDataFrame([(5, 3), (2, 3), (None, 3)], "a int, b int")
    assert [r[0] for r in df.select(days_overdue(F.col("a"), F.col("b"))).collect()] == [2, 0, None]


def test_rounded_ratio_half_away_from_zero(spark):
    rows = [(1, 8), (-1, 8), (2, 3), (5, 0), (1, None), (10**12, 3)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [0.13, -0.13, 0.67, None, None, 333333333333.33]
    pct = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), scale=100)).collect()]
    assert pct[:3] == [12.5, -12.5, 66.67]


def test_parsing_turns_bad_text_into_null(spark):
    from marquee.functions import parse_number, parse_timestamp
    from marquee.plans.contracts import coerce
    from pyspark.sql import types as T

    df = spark.createDataFrame([("2023-01-05 10:00:00", "2.50"), ("not a date", "x")], "t string, n string")
    got = df.select(parse_timestamp("t").alias("t"), parse_number("n").alias("n")).collect()
    assert got[0].t == dt.datetime(2023, 1, 5, 10) and got[1].t is None
    assert str(got[0].n) == "2.50" and got[1].n is None
    schema = T.StructType([T.StructField("n", T.DecimalType(12, 2))])
    cast, lost = coerce(df, schema)
    assert cast.schema["n"].dataType == T.DecimalType(12, 2)
    assert lost.first().n == 1
