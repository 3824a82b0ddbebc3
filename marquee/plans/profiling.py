"""Profiling of source tables: sizes, repeated rows, NULLs and column types.

Per table, everything a report needs comes from one plan: either a single
aggregate (NULL and value counts) or a grouping on a hash of the row followed by
an aggregate (distinct and repeated rows, with NULL counts weighted by the
group sizes), so each table is scanned once.  The per-table results are
stacked into one frame, so a profile of all tables is one Spark job.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.measures import rounded_ratio
from marquee.plans.outputs import OutputStore
from marquee.sources.reader import check_schema, source_path
from marquee.sources.schemas import SOURCE_TABLES

NO_NULL_COLUMNS = "—"  # em dash shown when no column holds NULLs


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _null_column_list(names: list[str], counts: list[Column]) -> Column:
    """'name (1,234), other (7)' by count descending then name, or an em dash."""
    items = F.array(*[F.struct(n.alias("n"), F.lit(c).alias("c")) for c, n in zip(names, counts)])
    present = F.filter(items, lambda x: x["n"] > 0)
    ordered = F.array_sort(
        present,
        lambda a, b: F.when(a["n"] > b["n"], -1).when(a["n"] < b["n"], 1)
        .when(a["c"] < b["c"], -1).when(a["c"] > b["c"], 1).otherwise(0),
    )
    text = F.array_join(
        F.transform(ordered, lambda x: F.concat(x["c"], F.lit(" ("), F.format_number(x["n"], 0), F.lit(")"))),
        ", ",
    )
    return F.when(F.size(present) > 0, text).otherwise(F.lit(NO_NULL_COLUMNS))


def _distinct_rows(df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """A row per distinct row of ``df`` with its number ``_n``, and whether each column is NULL in it.

    Rows are told apart by a 128-bit hash and by which of their columns are
    NULL, so the shuffle carries a few numbers however wide the table is.
    """
    cols = [F.col(c) for c in df.columns]
    masks = []
    for start in range(0, len(cols), 63):
        bits = [F.when(c.isNull(), F.lit(1 << i)).otherwise(0).cast("long") for i, c in enumerate(cols[start : start + 63])]
        masks.append(reduce(lambda x, y: x.bitwiseOR(y), bits).alias(f"_m{start // 63}"))
    hashes = [F.xxhash64(*cols).alias("_h0"), F.xxhash64(F.lit("second"), *cols).alias("_h1")]
    grouped = df.select(*hashes, *masks).groupBy("_h0", "_h1", *[f"_m{i}" for i in range(len(masks))]).agg(F.count(F.lit(1)).alias("_n"))
    is_null = [F.col(f"_m{i // 63}").bitwiseAND(F.lit(1 << i % 63)) != 0 for i in range(len(cols))]
    return grouped, is_null


def table_profile(df: DataFrame, table: str) -> DataFrame:
    """rows, duplicates, null_cells, null_pct and null_columns of one table."""
    cols = df.columns
    grouped, is_null = _distinct_rows(df)
    null_counts = [F.coalesce(F.sum(F.when(missing, F.col("_n"))), F.lit(0)).alias(f"_z{i}") for i, missing in enumerate(is_null)]
    stats = grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *null_counts,
    )
    z = [F.col(f"_z{i}") for i in range(len(cols))]
    cells = sum(z[1:], z[0]) if z else F.lit(0)
    total = F.col("rows") * F.lit(len(cols))
    pct = F.coalesce(rounded_ratio(cells, total, digits=2, scale=100), F.lit(0.0))
    return stats.select(
        F.lit(table).alias("table_name"),
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("duplicates"),
        cells.cast("long").alias("null_cells"),
        F.format_string("%.2f%%", pct).alias("null_pct"),
        _null_column_list(cols, z).alias("null_columns"),
    )


def source_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile rows of every table."""
    return _stack([table_profile(df, name) for name, df in tables.items()])


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """distinct_rows and duplicate_rows (rows minus distinct rows) per table; NULLs compare equal."""
    parts = []
    for name, df in tables.items():
        grouped, _ = _distinct_rows(df)
        parts.append(grouped.agg(
            F.count(F.lit(1)).alias("distinct_rows"), F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows")
        ).select(
            F.lit(name).alias("table_name"), F.col("distinct_rows").cast("long").alias("distinct_rows"),
            (F.col("_rows") - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
        ))
    return _stack(parts)


def _column_stats(df: DataFrame, table: str) -> DataFrame:
    """One row per column: position, simple type name, non-NULL count, table rows."""
    fields = df.schema.fields
    stats = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_c{i}").alias("non_null_count"),
        )
        for i, f in enumerate(fields)
    ])
    return stats.select(F.lit(table).alias("table_name"), F.col("_rows").alias("row_count"), F.inline(rows))


def column_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, position and non-NULL count of every column of every table."""
    return _stack([_column_stats(df, name) for name, df in tables.items()]).select(
        "table_name", "column_name", F.col("position").cast("int").alias("position"), "data_type",
        F.col("non_null_count").cast("long").alias("non_null_count"),
        F.col("row_count").cast("long").alias("row_count"),
    )


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs per column of every table, zeros included."""
    return column_overview(tables).select(
        "table_name", "column_name", (F.col("row_count") - F.col("non_null_count")).alias("null_count")
    )


def table_preview(df: DataFrame, table: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows (by the first column, then the rest) in long form beside column types.

    Columns: table_name, row_number, position, column_name, data_type, value
    (as text, NULL kept).  The limit is the point of a preview.
    """
    cols = df.columns
    head = df.orderBy(*cols).limit(n)
    numbered = head.withColumn("_row", F.row_number().over(Window.orderBy(*cols)))
    cells = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f.name).cast("string").alias("value"),
        )
        for i, f in enumerate(df.schema.fields)
    ])
    return numbered.select(
        F.lit(table).alias("table_name"), F.col("_row").cast("int").alias("row_number"), F.inline(cells)
    )


def source_extract(
    spark: SparkSession, root: str, staging: OutputStore, tables: Iterable[str] = SOURCE_TABLES
) -> DataFrame:
    """Snapshot source tables unchanged into ``staging`` and report their sizes.

    Each table is read in full and checked against its declared schema (a
    missing or differently typed column raises, naming table and column);
    all tables are then published unchanged together.  Returns (table_name,
    row_count, column_count) per table plus a TOTAL row, counted from the
    staged copies.
    """
    raw: dict[str, DataFrame] = {}
    for name in tables:
        try:
            raw[name] = spark.read.parquet(source_path(root, name))
        except AnalysisException as exc:
            raise FileNotFoundError(f"source table {name} is missing under {root}") from exc
        check_schema(raw[name], name)
    staging.publish(raw)
    staged = staging.read_all(list(raw))
    per_table = _stack([
        staged[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in raw.items()
    ])
    total = per_table.agg(F.sum("row_count").alias("row_count")).select(
        F.lit("TOTAL").alias("table_name"), F.col("row_count").cast("long"), F.lit(None).cast("int").alias("column_count")
    )
    return per_table.unionByName(total).select(
        "table_name", F.col("row_count").cast("long").alias("row_count"), F.col("column_count").cast("int")
    )
