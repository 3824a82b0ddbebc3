"""Differences between a table and its copy, against a comparison of all records."""

from __future__ import annotations

import pytest

from marquee.plans.copies import record_differences

SCHEMA = "place string, id long, a int, b int, record string"


def _table(spark, rows):
    return spark.createDataFrame([(*key, *values) for key, values in rows.items()], SCHEMA)


@pytest.mark.parametrize("levels", [(12, 24), (1, 3), ()])
def test_every_difference_is_named(spark, levels):
    original = {("x" if i % 2 else "y", i): (i, None if i % 5 else 7, "r") for i in range(200)}
    copy = dict(original)
    want = {}
    for key, values, changed in [
        (("x", 11), (None, 11, "r"), ["a", "b"]),  # the value moves into the column that was NULL
        (("y", 20), (20, 7, None), ["record"]), (("x", 35), (35, None, "r"), ["b"]), (("y", 50), (50, 7, "r"), None),
    ]:
        copy[key] = values
        if changed:
            want[key] = ("changed", changed)
    del copy["y", 0]
    copy["x", 0] = original["y", 0]
    want |= {("y", 0): ("missing", []), ("x", 0): ("extra", [])}
    found = record_differences(_table(spark, original), _table(spark, copy).repartition(3), ["place", "id"], levels).collect()
    assert {(r.place, r.id): (r.difference, r.changed_columns) for r in found} == want and len(found) == len(want)


def test_equal_and_empty_tables(spark):
    table = _table(spark, {("x", i): (i, None, "r") for i in range(20)})
    assert record_differences(table, table.repartition(2), ["place", "id"]).count() == 0
    assert {r.difference for r in record_differences(table.limit(0), table, ["place", "id"]).collect()} == {"extra"}
    assert record_differences(table, table.limit(0), ["place", "id"]).count() == 20
