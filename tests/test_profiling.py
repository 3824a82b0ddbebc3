"""Profiling results equal a brute-force pandas computation on the odd data."""

from __future__ import annotations

import pandas as pd
from builders import data_dir

from marquee.plans import profiling
from marquee.sources.reader import load_sources
from marquee.sources.schemas import SOURCE_TABLES


def _pandas(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{root}/{name}.parquet")


def test_profile_matches_pandas(spark):
    root = data_dir("odd")
    got = {r.table_name: r for r in profiling.source_profile(load_sources(spark, root)).collect()}
    for name in SOURCE_TABLES:
        pdf = _pandas(root, name)
        nulls = pdf.isna().sum()
        rows, cols = pdf.shape
        r = got[name]
        assert r.rows == rows
        assert r.duplicates == int(pdf.astype(str).duplicated().sum())
        assert r.null_cells == int(nulls.sum())
        pct = 0.0 if rows == 0 else nulls.sum() / (rows * cols) * 100
        assert abs(float(r.null_pct.rstrip("%")) - pct) <= 0.005 + 1e-9
        listed = sorted(((-int(n), c) for c, n in nulls.items() if n > 0))
        expected = ", ".join(f"{c} ({-n:,})" for n, c in listed) or "—"
        assert r.null_columns == expected


def test_column_overview_matches_pandas(spark):
    root = data_dir("odd")
    got = profiling.column_overview(load_sources(spark, root)).collect()
    for r in got:
        pdf = _pandas(root, r.table_name)
        assert r.row_count == len(pdf)
        assert r.non_null_count == int(pdf[r.column_name].notna().sum())
        assert list(pdf.columns)[r.position - 1] == r.column_name
    types = {(r.table_name, r.column_name): r.data_type for r in got}
    assert types[("payment", "amount")] == "decimal(5,2)"
    assert types[("rental", "rental_date")] == "timestamp_ntz"


def test_preview_is_bounded_and_typed(spark):
    df = load_sources(spark, data_dir("sf0.001"), ["rental"])["rental"]
    rows = profiling.table_preview(df, "rental", n=3).collect()
    assert len(rows) == 3 * len(df.columns)
    assert {r.row_number for r in rows} == {1, 2, 3}


def test_rows_are_told_apart_by_what_is_missing(spark):
    """Wide rows, equal ones and ones that differ only in which column is NULL; the plan shuffles no text."""
    wide = ", ".join(f"c{i} string" for i in range(70))
    row = lambda at: tuple("a" if i == at else None for i in range(70))
    df = spark.createDataFrame([row(0), row(1), row(69), row(69), row(None), row(None), row(None)], wide)
    assert [tuple(r) for r in profiling.duplicate_rows({"t": df}).collect()] == [("t", 4, 3)]
    profile = profiling.table_profile(df, "t").first()
    assert (profile.rows, profile.duplicates, profile.null_cells) == (7, 3, 486) and "c69 (5)" in profile.null_columns
    plan = profiling.duplicate_rows({"t": df})._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [_h0" in plan and "Aggregate [c0" not in plan
