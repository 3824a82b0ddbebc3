"""The incrementally loaded warehouse equals a full build, whatever arrives and wherever a load stops."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import data_dir, money, small_world, table, ts
from oracle import normalised
from pyspark.sql import functions as F

from marquee.plans import STRICT
from marquee.plans.increments import IncrementalWarehouse, changes
from marquee.plans.warehouse import WAREHOUSE_TABLES, build_tables
from marquee.sources.reader import load_sources

CUT = dt.datetime(2023, 7, 1)


def _rows(df):
    return normalised([tuple(r) for r in df.select(sorted(df.columns)).collect()])


def _by_id(tables, name):
    """Rows by natural id with every surrogate key replaced, built with plain dictionaries."""
    ids = {"customer": "customer_id", "film": "film_id", "store": "store_id", "staff": "staff_id", "category": "category_id", "actor": "actor_id"}
    names = {f"{d}_key": {r[f"{d}_key"]: r[i] for r in tables[f"dim_{d}"]} for d, i in ids.items()}
    out = {}
    for row in tables[name]:
        row = row.asDict()
        own = f"{name[4:]}_key" if name.startswith("dim_") else None
        row = {c: names[c].get(v) if c in names else v for c, v in row.items() if c != own or c == "date_key"}
        key = row.get({"dim_date": "date_key", "fact_rental": "rental_id", "fact_payment": "payment_id"}.get(name, ids.get(name[4:])))
        out[key if not name.startswith("bridge") else tuple(row.values())] = row
    return out


def test_two_loads_equal_a_full_build(spark, scratch):
    sources = load_sources(spark, data_dir("odd"))
    wh = IncrementalWarehouse(spark, f"{scratch}/dw", width=97)
    wh.load(sources, before=CUT)
    early = build_tables({n: df.where(F.col("last_update") < F.lit(CUT)) for n, df in sources.items()}, STRICT)
    full = build_tables(sources, STRICT)
    report = {r.table_name: r for r in wh.load(sources).collect()}
    before, after = ({n: t[n].collect() for n in WAREHOUSE_TABLES} for t in (early, full))
    stored = wh.tables()
    for name in WAREHOUSE_TABLES:
        assert _rows(stored[name]) == _rows(full[name]), name
        a, b = _by_id(before, name), _by_id(after, name)
        want = (len(a), len(b.keys() - a.keys()), sum(a[k] != b[k] for k in a.keys() & b.keys()), len(a.keys() - b.keys()), len(b))
        assert tuple(report[name])[1:] == want, name
    folders = wh.folders
    again = IncrementalWarehouse(spark, f"{scratch}/dw", width=97)
    assert _rows(again.load(sources)) == _rows(spark.createDataFrame(list(report.values()))) and again.folders == folders


def _world(spark, late=(), payments=()):
    person = {"store_id": 1, "first_name": "A", "last_name": "B", "address": "x", "district": "d", "phone": "1", "active": 1, "create_date": ts(1)}
    renters = [{**person, "customer_id": i, "city_id": 1} for i in (1, 2, 3)]
    rentals = [{"rental_id": i, "rental_date": ts(1 + i % 20), "inventory_id": 1 + i % 3, "customer_id": 1 + i % 3, "staff_id": 1} for i in range(1, 31)]
    taken = [{"payment_id": i, "customer_id": 1 + i % 3, "staff_id": 1, "rental_id": i, "amount": money("1.00"), "payment_date": ts(3)} for i in range(1, 31)]
    world = small_world(spark, renter=renters, rental=rentals, payment=taken + list(payments))
    for name, row in late:
        world[name] = world[name].union(table(spark, name, [{**(person if name == "renter" else {}), "last_update": ts(1, month=8), **row}]))
    return world


def _check(spark, wh, world):
    full = build_tables(world, STRICT)
    assert {n: _rows(df) for n, df in wh.tables().items()} == {n: _rows(full[n]) for n in WAREHOUSE_TABLES}


def test_deletion_and_return_pass_through(spark, scratch):
    wh = IncrementalWarehouse(spark, f"{scratch}/dw", width=10)
    wh.load(_world(spark))
    gone = _world(spark, [("renter", {"customer_id": 2, "city_id": 99})])
    report = {r.table_name: tuple(r)[1:] for r in wh.load(gone).collect()}
    assert report["dim_customer"] == (3, 0, 0, 1, 2)
    assert report["fact_rental"] == (30, 0, 0, 10, 20) and report["fact_payment"] == (30, 0, 0, 10, 20)
    _check(spark, wh, gone)
    back = _world(spark, [("city", {"city_id": 99, "city": "New", "country_id": 1, "country": "Utopia"}), ("renter", {"customer_id": 2, "city_id": 99})])
    back["city"] = back["city"].withColumn("last_update", F.when(F.col("city_id") == 99, F.lit(ts(2, month=8))).otherwise(F.col("last_update")).cast("timestamp_ntz"))
    assert {r.table_name: tuple(r)[1:] for r in wh.load(back).collect()}["fact_rental"] == (20, 10, 0, 0, 30)
    _check(spark, wh, back)


def test_only_touched_ranges_are_written(spark, scratch):
    wh = IncrementalWarehouse(spark, f"{scratch}/dw", width=10)
    wh.load(_world(spark))
    before = wh.folders
    returned = _world(spark, [("rental", {"rental_id": 15, "rental_date": ts(16), "return_date": ts(18), "inventory_id": 1, "customer_id": 1, "staff_id": 1})])
    wh.load(returned)
    new = {n for n, folder in wh.folders.items() if before.get(n) != folder and "/" in n}
    assert new == {"rental/1", "fact_rental/1", "fact_payment/1"}
    _check(spark, wh, returned)


def test_a_stopped_load_has_no_effect(spark, scratch, monkeypatch):
    world = _world(spark)
    wh = IncrementalWarehouse(spark, f"{scratch}/dw", width=10)
    wh.load(world, before=ts(1, month=2))
    more = _world(spark, [("rental", {"rental_id": 31, "rental_date": ts(2), "inventory_id": 1, "customer_id": 1, "staff_id": 1})])
    monkeypatch.setattr(wh.store, "commit", lambda folders: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        wh.load(more)
    resumed = IncrementalWarehouse(spark, f"{scratch}/dw", width=10)
    _check(spark, resumed, world)
    assert resumed.load(more).where("table_name = 'fact_rental'").first().inserted == 1
    _check(spark, resumed, more)


def test_changed_rows_are_told_by_their_hash(spark):
    """A value that moves to another column that was NULL is a change; only keys and a hash are joined."""
    rows = lambda *r: spark.createDataFrame(r, "id long, a long, b long")
    found = changes(rows((1, 5, None), (2, 1, 1), (3, None, None)), rows((1, None, 5), (2, 1, 1), (4, 0, 0)), ["id"])
    assert tuple(found.first()) == (1, 1, 1)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64(" in plan and "struct(" not in plan
