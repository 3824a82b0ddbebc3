"""Copies out at once, days without any left, payback days and customers per period, worked out by hand."""

from __future__ import annotations

import datetime as dt

from builders import money, small_world, table, ts

from marquee.plans import STRICT
from marquee.plans.activity import monthly_renters, renters_by_period
from marquee.plans.stock import payback, stock_need
from marquee.plans.warehouse import build_tables


def rental(i, copy, start, end, customer=1):
    return {"rental_id": i, "inventory_id": copy, "customer_id": customer, "staff_id": 1, "rental_date": start, "return_date": end}


def test_days_without_a_copy_left(spark):
    copies = [(1, 1, 1), (2, 1, 1), (3, 1, 2), (4, 2, 1), (5, 3, 1)]  # copy, film, store
    inventory = table(spark, "inventory", [{"inventory_id": i, "film_id": f, "store_id": s} for i, f, s in copies])
    rentals = table(spark, "rental", [
        rental(1, 1, ts(30), ts(10, month=2)), rental(2, 1, ts(5, month=2), ts(12, month=2)),  # one copy, overlapping: January 30 to February 11
        rental(3, 2, ts(31), ts(3, month=2)), rental(4, 2, ts(3, month=2), ts(4, month=2)), rental(5, 2, ts(8, month=2), ts(9, month=2)),
        rental(6, 3, ts(20, month=2), None), rental(7, 4, ts(3), ts(3, 5)), rental(8, 4, ts(3), ts(2)), rental(9, 4, None, ts(9)),
        rental(10, 99, ts(3), ts(9)), rental(11, 4, ts(1, month=3), None),  # an unknown copy, and one after the last day
    ])
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in stock_need(rentals, inventory, dt.date(2023, 2, 25)).collect()}
    assert rows == {
        (1, 1): (2, 2, dt.date(2023, 1, 31), 5, 4), (2, 1): (1, 1, dt.date(2023, 2, 20), 6, 6),
        (1, 2): (1, 0, None, 0, 0), (1, 3): (1, 0, None, 0, 0),
    }


def test_payback_day_stays_after_a_refund(spark):
    paid = [(1, 3, "39.97"), (1, 5, "0.02"), (1, 5, "-0.02"), (1, 7, "0.01"), (1, 9, "-5.00"), (2, 4, "9.98"), (None, 4, "50.00")]
    payments = [
        {"payment_id": i, "customer_id": 1, "staff_id": 1, "rental_id": r, "amount": money(a), "payment_date": ts(day)} for i, (r, day, a) in enumerate(paid)
    ]
    world = small_world(spark, rental=[rental(1, 1, ts(1), ts(3)), rental(2, 2, ts(1), ts(3))], payment=payments)
    rows = {tuple(r) for r in payback(build_tables(world, STRICT), world["inventory"]).collect()}
    assert rows == {(1, 2, money("39.98"), money("34.98"), dt.date(2023, 1, 7)), (2, 1, money("9.99"), money("9.98"), None)}


def test_customers_of_longer_periods(spark):
    rentals = [
        rental(1, 1, ts(5), None), rental(2, 1, ts(6), None), rental(3, 3, ts(7), None), rental(4, 1, ts(5, month=3), None, 2),
        rental(5, 1, ts(5, month=4), None), rental(6, 3, ts(1, year=2024), None, 2),
    ]
    monthly = monthly_renters(build_tables(small_world(spark, rental=rentals), STRICT))
    rows = {(r.store, r.period, r.period_start.isoformat()): (r.rentals, r.customers) for r in renters_by_period(monthly).collect()}
    assert {k[1:]: v for k, v in rows.items() if k[0] == "all"} == {
        ("month", "2023-01-01"): (3, 1), ("month", "2023-03-01"): (1, 1), ("month", "2023-04-01"): (1, 1), ("month", "2024-01-01"): (1, 1),
        ("quarter", "2023-01-01"): (4, 2), ("quarter", "2023-04-01"): (1, 1), ("quarter", "2024-01-01"): (1, 1),
        ("year", "2023-01-01"): (5, 2), ("year", "2024-01-01"): (1, 1), ("total", "2023-01-01"): (6, 2),
    }
    assert rows["2", "total", "2023-01-01"] == (2, 2) and rows["1", "year", "2023-01-01"] == (4, 2)
    assert renters_by_period(monthly.limit(0)).count() == 0


def test_more_customers_than_a_bitmap_block_holds(spark):
    fact = spark.range(1, 70_001).selectExpr("1 as store_key", "20230101 + id % 2 * 100 as date_key_rental", "id as customer_key")
    stores = spark.createDataFrame([(1, 7)], "store_key long, store_id long")
    monthly = monthly_renters({"fact_rental": fact.union(fact), "dim_store": stores})
    rows = {(r.store, r.period, r.period_start.month): (r.rentals, r.customers) for r in renters_by_period(monthly).collect()}
    assert rows["7", "month", 2] == (70_000, 35_000) and rows["all", "year", 1] == (140_000, 70_000)
