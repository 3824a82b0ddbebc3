"""Full refreshes: what they write, what they refuse to write, and reruns."""

from __future__ import annotations

import pytest
from builders import data_dir, small_world, ts
from pyspark.sql import functions as F

from marquee.plans import LENIENT, jobs
from marquee.plans.contracts import _each, constraint_audit
from marquee.plans.outputs import OutputStore
from marquee.plans.refresh import ConstraintViolation, refresh_lenient, refresh_strict
from marquee.plans.warehouse import WAREHOUSE_TABLES, Warehouse, default_warehouse
from marquee.sources.reader import load_sources


def test_strict_refresh_writes_and_reruns_identically(spark, scratch):
    root = data_dir("sf0.001")
    wh = Warehouse(spark, f"{scratch}/dw", "test_dw_strict")
    first = {r.table_name: r.row_count for r in refresh_strict(spark, root, wh).collect()}
    assert set(first) == set(WAREHOUSE_TABLES)
    snapshot = {n: sorted(map(tuple, wh.table(n).collect())) for n in ("dim_customer", "fact_rental")}
    second = {r.table_name: r.row_count for r in refresh_strict(spark, root, wh).collect()}
    assert first == second
    assert snapshot == {n: sorted(map(tuple, wh.table(n).collect())) for n in snapshot}
    listed = {t.name: t.description for t in spark.catalog.listTables("test_dw_strict")}
    assert set(listed) == set(WAREHOUSE_TABLES) and all(listed.values())
    recon = {r.check_name: r.status for r in OutputStore(spark, f"{wh.path}/_reports").read("reconciliation").collect()}
    assert set(recon) == {"Total Rentals", "Total Payments", "Total Revenue"}


def test_lenient_refresh_is_all_or_nothing(spark, scratch):
    root = data_dir("sf0.001")
    wh = Warehouse(spark, f"{scratch}/dw", "test_dw_lenient")
    rows = refresh_lenient(spark, root, wh, f"{scratch}/report").collect()
    assert len(rows) == len(WAREHOUSE_TABLES)
    # the source holds a status of 2 and a zero rental rate, which the lenient contract rejects
    assert {r.validation for r in rows} >= {"FAIL"} and not any(r.loaded for r in rows)
    with pytest.raises(KeyError):
        wh.table("dim_customer")
    report = OutputStore(spark, f"{scratch}/report").read("validation")
    assert report.where(F.col("status") == "FAIL").count() > 0


def test_a_report_does_not_store_what_a_refresh_refused(spark, scratch):
    for name, df in small_world(spark, rental=[
        {"rental_id": 1, "rental_date": ts(1), "inventory_id": 1, "customer_id": 1, "staff_id": 1}
    ]).items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    assert not any(r.loaded for r in jobs.warehouse_refresh_lenient(spark, scratch).collect())  # a status of 2
    assert jobs.report_pack_lenient(spark, scratch).count() > 0
    assert default_warehouse(spark, scratch, LENIENT).locations() == {}


def test_a_key_of_many_records_is_listed_for_each(spark):
    found = spark.createDataFrame([("t", "fk", "c", "7", 25), ("t", "fk", "c", None, 10), ("t", "pk", "c", "7", 1)],
                                  "table_name string, constraint_name string, column_name string, bad_value string, n long")
    rows = _each(found, block=10).groupBy("constraint_name", "bad_value").count().collect()
    assert {tuple(r) for r in rows} == {("fk", "7", 25), ("fk", None, 10), ("pk", "7", 1)}


def test_constraint_violation_stops_strict_refresh(spark, scratch, monkeypatch):
    import marquee.plans.refresh as refresh

    original = refresh.build_tables

    def broken(src, profile, prepared=None):
        tables = original(src, profile, prepared)
        tables["dim_film"] = tables["dim_film"].where("film_key <> 1")
        return tables

    monkeypatch.setattr(refresh, "build_tables", broken)
    wh = Warehouse(spark, f"{scratch}/dw", "test_dw_broken")
    with pytest.raises(ConstraintViolation):
        refresh_strict(spark, data_dir("sf0.001"), wh)
    with pytest.raises(KeyError):
        wh.table("fact_rental")
    violations = OutputStore(spark, f"{wh.path}/_reports").read("constraint_violations").collect()
    assert {(v.column_name, v.bad_value) for v in violations} == {("film_key", "1")}
    assert any(v.table_name == "fact_rental" for v in violations)


def test_clean_source_loads_leniently(spark, scratch):
    for name, table in load_sources(spark, data_dir("sf0.001")).items():
        if "active" in table.columns:
            table = table.withColumn("active", F.lit(1))
        if name == "film":
            table = table.where("rental_rate > 0").withColumn("rating", F.lit("PG"))
        if name == "payment":
            known = load_sources(spark, data_dir("sf0.001"), ["staff"])["staff"].select("staff_id")
            table = table.where("amount > 0").join(known, "staff_id", "left_semi")
        if name == "rental":
            table = table.where("rental_date is not null and (return_date is null or return_date >= rental_date)")
        table.write.parquet(f"{scratch}/src/{name}.parquet")
    wh = Warehouse(spark, f"{scratch}/dw", "test_dw_lenient_clean")
    rows = refresh_lenient(spark, f"{scratch}/src", wh, f"{scratch}/report").collect()
    failed = OutputStore(spark, f"{scratch}/report").read("validation").where("status = 'FAIL'").collect()
    assert not failed and all(r.loaded for r in rows)
    assert {r.table_name: r.row_count for r in rows} == {n: df.count() for n, df in wh.tables().items()}


def test_stored_warehouse_is_opened_not_built(spark, monkeypatch):
    import marquee.plans.warehouse as warehouse

    root = data_dir("sf0.001")
    first = jobs.rpt_top_films_by_rentals(spark, root).collect()
    monkeypatch.setattr(warehouse, "build_tables", None)
    assert jobs.rpt_top_films_by_rentals(spark.newSession(), root).collect() == first


def test_rule_reads_only_its_tables(spark, scratch):
    load_sources(spark, data_dir("sf0.001"), ["film"])["film"].write.parquet(f"{scratch}/film.parquet")
    assert jobs.dq_invalid_rating(spark, scratch).count() == jobs.dq_invalid_rating(spark, data_dir("sf0.001")).count()


def test_table_list_and_status_lines(spark):
    root = data_dir("sf0.001")
    names = {r.table_name for r in jobs.warehouse_table_list(spark, root).collect()}
    assert names == set(WAREHOUSE_TABLES)
    lines = {r.table_name: r.status for r in jobs.load_status_lines(spark, root).collect()}
    assert lines["dim_category"] == "dim_category loaded: 16 rows"


def test_audit_of_clean_build_is_empty(spark):
    from marquee.plans import STRICT
    from marquee.plans.warehouse import build_tables

    wh = build_tables(small_world(spark, rental=[
        {"rental_id": 1, "rental_date": ts(1), "return_date": None, "inventory_id": 1, "customer_id": 1, "staff_id": 1}
    ]), STRICT)
    assert constraint_audit(wh).count() == 0


def test_append_and_sql_views(spark, scratch):
    from marquee.plans import STRICT
    from marquee.plans.warehouse import build_tables

    wh = Warehouse(spark, f"{scratch}/dw", "test_dw_views")
    tables = build_tables(small_world(spark, rental=[
        {"rental_id": 1, "rental_date": ts(1), "return_date": ts(3), "inventory_id": 1, "customer_id": 1, "staff_id": 1}
    ]), STRICT)
    wh.write_all(tables)
    wh.append("dim_category", tables["dim_category"].selectExpr("category_key + 100 AS category_key", "category_id + 100 AS category_id", "category_name"))
    wh.register_views(prefix="v_")
    got = spark.sql("SELECT count(*) AS n FROM v_dim_category").first().n
    assert got == 4
    joined = spark.sql(
        "SELECT c.full_name, count(*) AS n FROM v_fact_rental r JOIN v_dim_customer c USING (customer_key) GROUP BY c.full_name"
    ).collect()
    assert [(r.full_name, r.n) for r in joined] == [("MARY-ANN O'NEIL", 1)]
