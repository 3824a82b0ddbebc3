"""Batches of payments: what is taken, what is refused, and what a second run adds."""

from __future__ import annotations

import pytest
from builders import money, small_world, table, ts

from marquee.plans.batches import PAYMENT_RULES, BrokenContract, PaymentBatches, stage_checked


def _payments(spark, rows):
    base = {"customer_id": 1, "staff_id": 1, "amount": money("2.00"), "payment_date": ts(1)}
    return table(spark, "payment", [{**base, "payment_id": i, **r} for i, r in rows.items()])


def test_batches_are_taken_or_refused_whole(spark, scratch):
    world = small_world(spark)
    rows = {
        1: {}, 2: {"amount": money("0.00")}, 3: {"payment_date": ts(2)}, 4: {"payment_date": ts(2, hour=23), "amount": money("-1.00"), "customer_id": 9},
        5: {"staff_id": 2, "customer_id": 9}, 6: {"staff_id": 7}, 7: {"staff_id": 2, "payment_date": ts(3), "rental_id": 99},
    }
    batches = PaymentBatches(spark, f"{scratch}/b")
    got = {(r.staff_id, r.payment_day.day): tuple(r)[2:] for r in batches.load(_payments(spark, rows), world["renter"], world["staff"]).collect()}
    assert got == {
        (1, 1): (2, 0, True, money("2.00")), (1, 2): (2, 1, False, money("0.00")), (2, 1): (1, 1, False, money("0.00")),
        (7, 1): (1, 1, False, money("0.00")), (2, 3): (1, 0, True, money("2.00")),
    }
    assert sorted(r.payment_id for r in batches.payments().collect()) == [1, 2, 7]
    assert {r.payment_id: r.failing for r in batches.store.read("refused").collect()} == {3: False, 4: True, 5: True, 6: True}

    parts = {n: f for n, f in batches.store.locations().items() if n != "refused"}
    batches.load(_payments(spark, rows), world["renter"], world["staff"])
    assert {n: f for n, f in batches.store.locations().items() if n != "refused"} == parts
    batches.load(_payments(spark, {**rows, 8: {"payment_date": ts(9)}}), world["renter"], world["staff"])
    after = batches.store.locations()
    assert parts.items() <= after.items() and len(after) == len(parts) + 2
    assert sorted(r.payment_id for r in batches.payments().collect()) == [1, 2, 7, 8]


def test_a_broken_contract_stops_the_write_it_is_found_in(spark, scratch):
    batches = PaymentBatches(spark, f"{scratch}/b")
    rows = _payments(spark, {1: {}, 2: {"amount": money("-3.00")}, 3: {"customer_id": None}})
    with pytest.raises(BrokenContract, match="customer_id missing in 1 rows, amount out of range in 1 rows"):
        stage_checked(batches.store, "payments", rows, PAYMENT_RULES)
    assert batches.payments() is None
    assert stage_checked(batches.store, "payments", rows.where("payment_id = 1"), PAYMENT_RULES)[1] == 1
