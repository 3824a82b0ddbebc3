"""Text deliveries: types come back, strings survive, and no failed value is lost."""

from __future__ import annotations

from decimal import Decimal

import pytest
from builders import ts

from marquee.plans.outputs import OutputStore
from marquee.plans.text_delivery import load_text
from marquee.sources.reader import SchemaMismatch
from marquee.sources.schemas import SOURCE_SCHEMAS


def _text(spark, name, rows):
    columns = SOURCE_SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))


def test_values_are_typed_or_accounted_for(spark, scratch):
    # Made-up rows with values that are none of their column's type.
    payments = [
        {"payment_id": " 1 ", "amount": "2.50", "payment_date": "2023-01-05 00:00:00.000000"},
        {"payment_id": "2", "amount": "n/a", "payment_date": "2023-02-30 10:00:00"},
        {"payment_id": "2", "amount": "n/a", "payment_date": None},
        {"payment_id": "3", "amount": "1.005"},
        {"payment_id": "4.5", "amount": "12345.00"},
    ]
    odd = ' "x", \n '
    names = [{"category_id": "1", "name": odd}, {"category_id": "2", "name": ""}, {"category_id": "3"}]
    store = OutputStore(spark, f"{scratch}/typed")
    counts = load_text({"payment": _text(spark, "payment", payments), "category": _text(spark, "category", names)}, store)
    found = {(r.table_name, r.column_name): (r.delivered, r.loaded, r.failed) for r in counts.collect()}
    assert len(found) == 10
    assert found["payment", "payment_id"] == (5, 4, 1)
    assert found["payment", "amount"] == (5, 1, 4)
    assert found["payment", "payment_date"] == (2, 1, 1)
    assert found["payment", "rental_id"] == (0, 0, 0)
    assert found["category", "name"] == (2, 2, 0)

    stored = store.read("payment")
    assert stored.schema == SOURCE_SCHEMAS["payment"] and stored.count() == 5
    first = stored.where("payment_id = 1").first()
    assert (first.amount, first.payment_date) == (Decimal("2.50"), ts(5))
    assert {r.category_id: r.name for r in store.read("category").collect()} == {1: odd, 2: "", 3: None}
    failed = sorted(tuple(r) for r in store.read("failed_values").collect())
    assert failed == [
        ("payment", "amount", "1.005"), ("payment", "amount", "12345.00"),
        ("payment", "amount", "n/a"), ("payment", "amount", "n/a"),
        ("payment", "payment_date", "2023-02-30 10:00:00"), ("payment", "payment_id", "4.5"),
    ]


def test_missing_column_stops_the_load(spark, scratch):
    store = OutputStore(spark, f"{scratch}/typed")
    with pytest.raises(SchemaMismatch, match="category: column name is missing"):
        load_text({"category": _text(spark, "category", []).drop("name")}, store)
    assert store.locations() == {}
