"""Checked reads of the source tables.

A source folder holds one Parquet dataset per table, ``<root>/<table>.parquet``.
Reads compare the file schema with the declared one and fail naming the table
and column on a missing or differently typed column; extra columns pass and
are dropped.  Nothing is read eagerly: Catalyst prunes columns and pushes
filters into each scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or holds it with another type."""


def source_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Project ``df`` onto the declared schema of ``table`` or raise."""
    declared = SOURCE_SCHEMAS[table]
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{table}: column {field.name} is missing")
        if actual[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{table}: column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return df.select(*declared.fieldNames())


def read_source(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one source table with its declared schema."""
    if table not in SOURCE_SCHEMAS:
        raise KeyError(f"unknown source table {table}")
    return check_schema(spark.read.parquet(source_path(root, table)), table)


def load_sources(
    spark: SparkSession, root: str, tables: Iterable[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    """Read several source tables into a name-to-DataFrame mapping."""
    return {name: read_source(spark, root, name) for name in tables}
