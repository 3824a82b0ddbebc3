"""Revenue is credited to the place where the customer lived at the time."""

from __future__ import annotations

from builders import money, table, ts

from marquee.plans.residence import revenue_by_residence


def test_moves_count_in_both_places(spark):
    person = {"store_id": 1, "first_name": "A", "last_name": "B", "address": "x", "district": "d", "phone": "1", "active": 1, "create_date": ts(1)}
    renter = table(spark, "renter", [
        {**person, "customer_id": 1, "city_id": 1, "last_update": ts(5)}, {**person, "customer_id": 1, "city_id": 2, "last_update": ts(10)},
        {**person, "customer_id": 2, "city_id": 3, "last_update": ts(1)}, {**person, "customer_id": 3, "city_id": 77, "last_update": ts(1)},
    ])
    city = table(spark, "city", [
        {"city_id": 1, "city": "Ayr", "country_id": 1, "country": "Utopia"}, {"city_id": 2, "city": "Bly", "country_id": 1, "country": "Utopia"},
        {"city_id": 3, "city": "Ayr", "country_id": 2, "country": "Elbonia"},
    ])
    paid = [(1, 1, "1.00"), (1, 9, "2.00"), (1, 10, "4.00"), (1, 20, "-1.00"), (2, 3, "8.00"), (3, 3, "16.00"), (9, 3, "32.00")]
    payments = table(spark, "payment", [
        {"payment_id": i, "customer_id": c, "staff_id": 1, "amount": money(a), "payment_date": ts(day)} for i, (c, day, a) in enumerate(paid)
    ])
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in revenue_by_residence(payments, renter, city).collect()}
    assert rows == {
        ("city", "Utopia", "Ayr"): (2, 1, money("3.00")), ("city", "Utopia", "Bly"): (2, 1, money("3.00")),
        ("city", "Elbonia", "Ayr"): (1, 1, money("8.00")), ("city", "Unknown", "Unknown"): (2, 2, money("48.00")),
        ("country", "Utopia", ""): (4, 1, money("6.00")), ("country", "Elbonia", ""): (1, 1, money("8.00")),
        ("country", "Unknown", ""): (2, 2, money("48.00")), ("all", "", ""): (7, 4, money("62.00")),
    }
    assert revenue_by_residence(payments.limit(0), renter, city).count() == 0
