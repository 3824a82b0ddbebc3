"""JDBC source and target round trips against an in-process (embedded, in-memory) Derby database."""

from __future__ import annotations

from builders import data_dir
from oracle import normalised

from marquee.plans import STRICT
from marquee.plans.warehouse import build_tables, export_jdbc
from marquee.sources.jdbc import extract_jdbc, read_jdbc_table, write_jdbc
from marquee.sources.reader import load_sources

URL = "jdbc:derby:memory:rental_source;create=true"


def _rows(df):
    return normalised([tuple(r) for r in df.collect()])


def test_source_round_trip_with_parallel_ranges(spark):
    src = load_sources(spark, data_dir("odd"), ["rental", "film", "category"])
    for name, df in src.items():
        write_jdbc(df, URL, name)
    back = extract_jdbc(spark, URL, ["rental", "film", "category"], num_partitions=4)
    assert back["rental"].rdd.getNumPartitions() == 4
    for name, df in src.items():
        assert back[name].schema.simpleString() == df.schema.simpleString(), (back[name].schema, df.schema)
        assert _rows(back[name]) == _rows(df)


def test_warehouse_export(spark):
    tables = build_tables(load_sources(spark, data_dir("sf0.001")), STRICT)
    url = "jdbc:derby:memory:rental_dw;create=true"
    export_jdbc(tables, url)
    back = read_jdbc_table(spark, url, "fact_rental", "rental_id", 3)
    assert back.count() == tables["fact_rental"].count()
