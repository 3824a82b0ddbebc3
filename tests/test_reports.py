"""Report invariants: no fan-out between facts, deterministic ties, zero instead of NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import money, small_world, ts
from pyspark.sql import functions as F

from marquee.plans import LENIENT, STRICT
from marquee.plans import reports as R
from marquee.plans.contracts import column_limits
from marquee.plans.warehouse import build_tables


def _world(spark, rentals, payments=()):
    return build_tables(small_world(spark, rental=list(rentals), payment=list(payments)), STRICT)


def test_facts_are_aggregated_apart(spark):
    rentals = [
        {"rental_id": i, "rental_date": ts(1), "return_date": ts(3), "inventory_id": 1, "customer_id": 1, "staff_id": 1}
        for i in (1, 2)
    ]
    payments = [
        {"payment_id": 10 + i, "customer_id": 1, "staff_id": 1, "rental_id": 1, "amount": money(a), "payment_date": ts(3)}
        for i, a in enumerate(["1.00", "2.00", "3.00"])
    ]
    wh = _world(spark, rentals, payments)
    staff = {r.staff_id: r for r in R.staff_performance(wh).collect()}
    assert (staff[1].total_rentals_processed, staff[1].total_payments_processed) == (2, 3)
    assert staff[1].total_revenue_collected == Decimal("6.00")
    assert (staff[2].total_rentals_processed, staff[2].total_revenue_collected) == (0, Decimal("0.00"))
    card = {r.store_id: r for r in R.store_scorecard(wh).collect()}
    assert card[1].total_revenue == Decimal("6.00") and card[1].avg_revenue_per_rental == 3.0
    assert card[2].total_rentals == 0 and card[2].avg_revenue_per_rental is None
    geo = R.customer_geography(wh).collect()
    assert [(g.total_rentals, g.total_revenue) for g in geo] == [(2, Decimal("6.00"))]


def test_ties_break_on_natural_id(spark):
    rentals = [
        {"rental_id": i, "rental_date": ts(1), "return_date": None, "inventory_id": inv, "customer_id": 1, "staff_id": 1}
        for i, inv in ((1, 1), (2, 2))
    ]
    top = R.top_films_by_rentals(_world(spark, rentals), k=1).collect()
    assert [(t.rank, t.film_id) for t in top] == [(1, 1)]


def test_no_open_rentals_means_zero_exposure(spark):
    rentals = [{"rental_id": 1, "rental_date": ts(1), "return_date": ts(2), "inventory_id": 1, "customer_id": 1, "staff_id": 1}]
    row = R.open_rental_exposure(_world(spark, rentals)).collect()[0]
    assert (row.total_replacement_value, row.unreturned_count) == (Decimal("0.00"), 0)


def test_geography_collation_is_opt_in(spark):
    from builders import small_world

    from marquee.plans.warehouse import build_tables as build

    # made-up cities that differ only in case, for the test
    cities = [
        {"city_id": 1, "city": "Lakeside", "country_id": 1, "country": "Utopia"},
        {"city_id": 2, "city": "LAKESIDE", "country_id": 1, "country": "Utopia"},
    ]
    rentals = [
        {"rental_id": i, "rental_date": ts(1), "return_date": ts(2), "inventory_id": 1, "customer_id": c, "staff_id": 1}
        for i, c in ((1, 1), (2, 2))
    ]
    wh = build(small_world(spark, city=cities, rental=rentals), STRICT)
    assert len(R.customer_geography(wh).collect()) == 2
    merged = R.customer_geography(wh, collation="UNICODE_CI_AI").collect()
    assert [(r.unique_customers, r.total_rentals) for r in merged] == [(2, 2)]


def test_refunds_offset_their_own_month(spark):
    pay = lambda i, amount, day, month, rental: {
        "payment_id": i, "customer_id": 1, "staff_id": 1, "rental_id": rental, "amount": money(amount), "payment_date": ts(day, month=month)}
    wh = _world(spark, [], [pay(1, "8.00", 3, 1, 1), pay(2, "-2.00", 4, 1, 9), pay(3, "0.00", 5, 1, None), pay(4, "0.00", 1, 2, 1), pay(5, "1.00", 1, 3, 1)])
    rows = sorted(map(tuple, R.refund_report(wh).collect()))
    assert rows == [
        (1, 2023, 1, 1, 1, Decimal("2.00"), [9], Decimal("8.00"), 0.25),
        (1, 2023, 2, 0, 1, Decimal("0.00"), [1], Decimal("0.00"), None),
    ]


def test_utilisation_counts_days_of_copies_once(spark):
    rent = lambda i, start, end, copy: {"rental_id": i, "rental_date": start, "return_date": end, "inventory_id": copy, "customer_id": 1, "staff_id": 1}
    world = small_world(spark, rental=[
        rent(1, ts(30), ts(3, month=2), 1), rent(2, ts(31), ts(2, month=2), 1), rent(3, ts(5), ts(5), 3),
        rent(4, ts(27, month=2), None, 2), rent(5, None, ts(9), 2), rent(6, ts(9), ts(8), 2), rent(7, ts(9), None, 99)])
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in R.film_utilisation(world["rental"], world["inventory"], dt.date(2023, 3, 2)).collect()}
    assert rows == {
        (1, 2023, 1): (2, 2, 62, 2 / 62), (1, 2023, 2): (2, 2, 56, 2 / 56), (1, 2023, 3): (2, 0, 62, 0.0),
        (2, 2023, 1): (1, 0, 31, 0.0), (2, 2023, 2): (1, 2, 28, 2 / 28), (2, 2023, 3): (1, 2, 31, 2 / 31),
    }
    assert R.film_utilisation(world["rental"], world["inventory"], dt.date(2022, 12, 31)).count() == 0


def test_cohorts_by_first_month(spark):
    rent = lambda i, customer, month: {"rental_id": i, "rental_date": ts(9, month=month), "return_date": None, "inventory_id": 1, "customer_id": customer, "staff_id": 1}
    wh = _world(spark, [rent(1, 1, 1), rent(2, 2, 1), rent(3, 2, 1), rent(4, 2, 4)])
    rows = sorted(map(tuple, R.retention_cohorts(wh).collect()))
    assert rows == [(dt.date(2023, 1, 1), 0, 2, 2, 1.0), (dt.date(2023, 1, 1), 3, 2, 1, 0.5)]


def test_values_beyond_column_limits(spark):
    wh = _world(spark, [])
    long = wh["dim_store"].withColumn("phone", F.lit("5" * 21)).withColumn("district", F.lit(None).cast("string")).where("store_id = 1")
    rows = {tuple(r) for r in column_limits({**wh, "dim_store": long}).where("table_name != 'dim_date'").collect()}
    assert rows == {("dim_store", 1, "phone", "too_long", 21), ("dim_store", 1, "district", "missing", None)}


def test_lenient_reports_count_what_the_strict_ones_drop(spark):
    rentals = [
        {"rental_id": 1, "rental_date": ts(1), "return_date": ts(6), "inventory_id": 1, "customer_id": 1, "staff_id": 1},
        {"rental_id": 2, "rental_date": ts(1), "return_date": ts(2), "inventory_id": 1, "customer_id": 1, "staff_id": 1},
        {"rental_id": 3, "rental_date": ts(1), "return_date": ts(2), "inventory_id": 1, "customer_id": 1, "staff_id": 1},
        {"rental_id": 4, "return_date": ts(2), "inventory_id": 1, "customer_id": 1, "staff_id": 1},  # no rental date
        {"rental_id": 5, "inventory_id": 2, "customer_id": 1, "staff_id": 1},
        {"rental_id": 6, "rental_date": ts(1), "inventory_id": 2, "customer_id": 99, "staff_id": 1},  # unknown customer
    ]
    payments = [{"payment_id": 1, "customer_id": 1, "staff_id": 1, "rental_id": 6, "amount": money("4.00"), "payment_date": ts(3)}]
    wh = build_tables(small_world(spark, rental=rentals, payment=payments), LENIENT)
    found = {(r.report_name, r.row_key, r.measure): r.value for r in R.figures({n: f(wh) for n, f in R.LENIENT_REPORTS.items()}).collect()}
    assert found["rpt_top_films_by_revenue", "1", "film_id"] == 2  # its rental is in no fact
    assert found["rpt_late_films", "1", "late_return_pct"] == 25.0
    assert found["rpt_late_films", "1", "avg_days_overdue"] == 0.7  # 2 days over three rentals with a duration
    assert found["rpt_duration_by_category_film", "Drama|1", "avg_actual_duration"] == 2.33
    assert found["rpt_duration_by_category_film", "Drama|1", "total_rentals"] == 4
    assert found["rpt_monthly_rentals", "2023|1", "total_rentals"] == 3
    assert found["rpt_open_rental_exposure", "", "unreturned_count"] == 1
    assert not [k for k in found if k[0] == "rpt_open_rentals"]
