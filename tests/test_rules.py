"""Hand-computed cases for the two rule sets, on small made-up tables."""

from __future__ import annotations

from builders import money, small_world, ts

from marquee.plans import LENIENT, STRICT
from marquee.plans.warehouse import build_tables


def _by(rows, key):
    return {getattr(r, key): r for r in rows}


def test_names_emails_and_status(spark):
    src = small_world(spark)
    strict = build_tables(src, STRICT)
    lenient = build_tables(src, LENIENT)
    actor_s = strict["dim_actor"].collect()[0].full_name
    actor_l = lenient["dim_actor"].collect()[0].full_name
    assert (actor_s, actor_l) == ("Mary-ann O'neil", "Mary-Ann O'Neil")
    cust_s = _by(strict["dim_customer"].collect(), "customer_id")
    cust_l = _by(lenient["dim_customer"].collect(), "customer_id")
    assert cust_s[1].full_name == "MARY-ANN O'NEIL" and cust_l[1].full_name == "Mary-Ann O'Neil"
    assert cust_s[1].email == "N/A" and cust_l[1].email == "unknown@unknown.com"
    assert cust_s[1].city == "Lakeside" and cust_l[1].city == "Lakeside "
    staff_s = _by(strict["dim_staff"].collect(), "staff_id")
    staff_l = _by(lenient["dim_staff"].collect(), "staff_id")
    assert staff_s[2].active_status == "Inactive" and staff_l[2].active_status is None
    film_s = _by(strict["dim_film"].collect(), "film_id")
    film_l = _by(lenient["dim_film"].collect(), "film_id")
    assert film_s[2].rating is None and film_l[2].rating == "Unrated"
    assert film_l[1].title == "Amber River" and film_s[1].title == "AMBER RIVER"


def test_unknown_city_drops_or_fills(spark):
    src = small_world(spark, renter=[
        {"customer_id": 7, "store_id": 1, "first_name": "A", "last_name": "B", "address": "x", "district": "d",
         "city_id": 99, "phone": "p", "active": 1, "create_date": ts(1)},
    ])
    assert build_tables(src, STRICT)["dim_customer"].count() == 0
    row = build_tables(src, LENIENT)["dim_customer"].collect()[0]
    assert (row.city, row.country, row.customer_key) == ("Unknown", "Unknown", 1)


def test_durations_lateness_and_open_rentals(spark):
    src = small_world(spark, rental=[
        {"rental_id": 10, "rental_date": ts(1, 23), "return_date": ts(5, 1), "inventory_id": 1, "customer_id": 1, "staff_id": 1},
        {"rental_id": 11, "rental_date": ts(2, 12), "return_date": ts(2, 11), "inventory_id": 1, "customer_id": 1, "staff_id": 1},
        {"rental_id": 12, "rental_date": ts(3, 9), "return_date": None, "inventory_id": 2, "customer_id": 2, "staff_id": 1},
    ])
    s = _by(build_tables(src, STRICT)["fact_rental"].collect(), "rental_id")
    l_ = _by(build_tables(src, LENIENT)["fact_rental"].collect(), "rental_id")
    assert (s[10].rental_duration_days, s[10].days_overdue, s[10].is_late_return) == (4, 1, 1)
    assert (l_[10].rental_duration_days, l_[10].days_overdue, l_[10].is_late_return) == (3, 0, 0)
    assert (s[11].rental_duration_days, l_[11].rental_duration_days) == (0, -1)
    assert (s[12].date_key_return, s[12].rental_duration_days, s[12].is_late_return, s[12].is_returned) == (-1, None, None, 0)
    assert (l_[12].is_late_return, l_[12].days_overdue) == (0, None)


def test_payment_store_and_missing_rental(spark):
    src = small_world(spark, rental=[
        {"rental_id": 10, "rental_date": ts(1), "return_date": ts(2), "inventory_id": 1, "customer_id": 1, "staff_id": 2},
    ], payment=[
        {"payment_id": 100, "customer_id": 1, "staff_id": 2, "rental_id": 10, "amount": money("1.00"), "payment_date": ts(2)},
        {"payment_id": 101, "customer_id": 1, "staff_id": 2, "rental_id": None, "amount": money("2.00"), "payment_date": ts(2)},
        {"payment_id": 101, "customer_id": 1, "staff_id": 2, "rental_id": None, "amount": money("2.00"), "payment_date": ts(2)},
    ])
    strict = build_tables(src, STRICT)
    lenient = build_tables(src, LENIENT)
    stores = {r.store_id: r.store_key for r in strict["dim_store"].collect()}
    s = _by(strict["fact_payment"].collect(), "payment_id")
    l_ = _by(lenient["fact_payment"].collect(), "payment_id")
    assert len(s) == 2
    assert s[100].store_key == stores[2] and l_[100].store_key == stores[1]
    assert s[101].store_key == stores[2] and l_[101].store_key == stores[2]
    assert s[101].film_key is None and s[100].film_key is not None
