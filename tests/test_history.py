"""Customer versions: what opens one, and how their periods join up."""

from __future__ import annotations

from builders import data_dir, table, ts

from marquee.plans.current import current_customers
from marquee.plans.history import customer_history
from marquee.sources.reader import read_source


def _versions(spark, rows):
    found = customer_history(table(spark, "renter", rows)).orderBy("customer_id", "version").collect()
    return [(r.customer_id, r.version, r.valid_from, r.valid_to, r.is_current, r.email) for r in found]


def test_only_changes_open_a_version(spark):
    rows = [
        {"customer_id": 1, "email": "b", "last_update": ts(5)},
        {"customer_id": 1, "email": "a", "last_update": ts(1)},
        {"customer_id": 1, "email": "a", "last_update": ts(1)},  # a copy
        {"customer_id": 1, "email": "a", "last_update": ts(3)},  # nothing new
        {"customer_id": 1, "email": "a", "last_update": ts(7)},  # back to the first address
        {"customer_id": 2, "email": None, "last_update": ts(2)},
        {"customer_id": 2, "email": None, "last_update": ts(4)},
        {"customer_id": 2, "email": "", "last_update": ts(6)},
    ]
    assert _versions(spark, rows) == [
        (1, 1, ts(1), ts(5), False, "a"),
        (1, 2, ts(5), ts(7), False, "b"),
        (1, 3, ts(7), None, True, "a"),
        (2, 1, ts(2), ts(6), False, None),
        (2, 2, ts(6), None, True, ""),
    ]


def test_no_customers(spark):
    assert _versions(spark, []) == []


def test_current_version_is_the_current_customer(spark):
    renter = read_source(spark, data_dir("odd"), "renter")
    columns = [c for c in renter.columns if c != "last_update"]
    current = customer_history(renter).where("is_current").select(*columns)
    expected = current_customers(renter).select(*columns)
    assert current.exceptAll(expected).isEmpty() and expected.exceptAll(current).isEmpty()
