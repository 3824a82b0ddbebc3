"""Relational databases as source and target, through Spark's JDBC data source.

Source tables are read in parallel: for a table with a numeric key, the key
range is fetched with an aggregate the database evaluates itself
(aggregate push-down), then ``numPartitions`` range queries split the table
across executors.  Timestamps without a zone are read as ``timestamp_ntz``.
Every read is checked against the declared source schema.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.reader import check_schema
from marquee.sources.schemas import SOURCE_TABLES

# Numeric key used to split each growing source table into range queries.
PARTITION_COLUMNS = {
    "rental": "rental_id",
    "payment": "payment_id",
    "inventory": "inventory_id",
    "renter": "customer_id",
    "film": "film_id",
    "film_category": "film_id",
    "film_actor": "film_id",
}


def _reader(spark: SparkSession, url: str, table: str, options: dict[str, str] | None):
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("preferTimestampNTZ", "true").option("pushDownAggregate", "true")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read one table; split into ``num_partitions`` key ranges when a partition column is given."""
    if partition_column is None or num_partitions <= 1:
        return _reader(spark, url, table, options).load()
    bounds = _reader(spark, url, table, options).load().agg(
        F.min(partition_column).alias("lo"), F.max(partition_column).alias("hi")
    ).first()
    if bounds is None or bounds.lo is None:
        return _reader(spark, url, table, options).load()
    return (
        _reader(spark, url, table, options)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(bounds.lo))
        .option("upperBound", str(bounds.hi + 1))
        .option("numPartitions", str(num_partitions))
        .load()
    )


def extract_jdbc(
    spark: SparkSession,
    url: str,
    tables: Iterable[str] = SOURCE_TABLES,
    num_partitions: int = 8,
    options: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Full snapshots of the source tables from a database, checked against their declared schemas."""
    out = {}
    for name in tables:
        df = read_jdbc_table(spark, url, name, PARTITION_COLUMNS.get(name), num_partitions, options)
        out[name] = check_schema(df, name)
    return out


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", options: dict[str, str] | None = None) -> None:
    """Replace (or append to) a database table with ``df``; each partition writes in batches."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
