"""Loading source tables that were delivered as plain text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans.outputs import OutputStore
from marquee.sources.reader import SchemaMismatch
from marquee.sources.schemas import SOURCE_SCHEMAS

FAILED_VALUES = "failed_values"


def _value(text: Column, kind: T.DataType) -> Column:
    """``text`` as a value of ``kind``, or NULL if it is none; strings stay exactly as they are."""
    if isinstance(kind, T.StringType):
        return text
    value = text.try_cast(kind)
    if isinstance(kind, T.DecimalType):  # a cast would round surplus places away
        value = F.when(value == text.try_cast("decimal(38,18)"), value)
    return value


def _check_columns(name: str, df: DataFrame) -> None:
    for column in SOURCE_SCHEMAS[name].fieldNames():
        if column not in df.columns:
            raise SchemaMismatch(f"{name}: column {column} is missing")


def _typed(name: str, df: DataFrame) -> DataFrame:
    return df.select(*[_value(F.col(f.name), f.dataType).alias(f.name) for f in SOURCE_SCHEMAS[name]])


def _failed(name: str, df: DataFrame) -> DataFrame:
    """Every value that is not of its column's type, with its original text."""
    failures = [
        F.when(
            F.col(f.name).isNotNull() & _value(F.col(f.name), f.dataType).isNull(),
            F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("value")),
        )
        for f in SOURCE_SCHEMAS[name] if not isinstance(f.dataType, T.StringType)
    ]
    return df.select(F.lit(name).alias("table_name"), F.inline(F.array_compact(F.array(*failures))))


def _present(name: str, df: DataFrame, label: str) -> DataFrame:
    """Values that are not NULL, one row per declared column."""
    columns = SOURCE_SCHEMAS[name].fieldNames()
    counts = df.agg(*[F.count(c).alias(c) for c in columns])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias(label)) for c in columns]
    return counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*rows)))


def load_text(delivered: dict[str, DataFrame], store: OutputStore) -> DataFrame:
    """Store text tables in their declared types and account for every value, column by column.

    ``delivered`` maps source tables to frames of strings, read from whatever
    text format they came in. Spaces around numbers and times are accepted.
    Text that is no value of the column's type becomes NULL, and is stored
    with its table and column as ``failed_values``; no row is dropped.
    ``loaded`` is counted in the stored tables, so it shows what arrived. A
    missing declared column stops the load before anything is written.
    """
    for name, df in delivered.items():
        _check_columns(name, df)
    failed = reduce(DataFrame.unionByName, [_failed(name, df) for name, df in delivered.items()])
    store.publish({**{name: _typed(name, df) for name, df in delivered.items()}, FAILED_VALUES: failed})
    stored = store.read_all(list(delivered))
    before = reduce(DataFrame.unionByName, [_present(name, df, "delivered") for name, df in delivered.items()])
    after = reduce(DataFrame.unionByName, [_present(name, df, "loaded") for name, df in stored.items()])
    return before.join(after, ["table_name", "column_name"]).withColumn("failed", F.col("delivered") - F.col("loaded"))
