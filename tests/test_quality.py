"""Each quality rule finds the defect planted for it, and nothing on clean rows."""

from __future__ import annotations

from builders import money, small_world, ts

from marquee.plans import LENIENT, STRICT
from marquee.plans.contracts import constraint_audit, contract_validation
from marquee.plans.quality import fact_rental_orphans, invalid_active_status, negative_overdue, source_rule_results
from marquee.plans.warehouse import build_tables

CLEAN = {"rental_id": 1, "rental_date": ts(1), "return_date": ts(2), "inventory_id": 1, "customer_id": 1, "staff_id": 1}


def _ids(df, col):
    return sorted(r[col] for r in df.collect())


def test_source_rules_find_planted_rows(spark):
    rentals = [
        CLEAN,
        {**CLEAN, "rental_id": 2, "rental_date": None},                          # DQ-01
        {**CLEAN, "rental_id": 3, "rental_date": ts(2, 12), "return_date": ts(2, 11)},  # DQ-02 only
        {**CLEAN, "rental_id": 4, "rental_date": ts(3, 1), "return_date": ts(2, 23)},   # DQ-02 and DQ-10
        {**CLEAN, "rental_id": 5, "inventory_id": 99},                           # DQ-04 and DQ-06
    ]
    payments = [
        {"payment_id": 1, "customer_id": 1, "staff_id": 1, "rental_id": 1, "amount": money("0.00"), "payment_date": ts(2)},
        {"payment_id": 2, "customer_id": 1, "staff_id": 1, "rental_id": 1, "amount": money("-1.00"), "payment_date": ts(2)},
        {"payment_id": 3, "customer_id": 77, "staff_id": 1, "rental_id": 1, "amount": money("1.00"), "payment_date": ts(2)},
        {"payment_id": 4, "customer_id": 77, "staff_id": 88, "rental_id": 1, "amount": money("1.00"), "payment_date": ts(2)},
    ]
    renters = [
        {"customer_id": c, "store_id": 1, "first_name": "A", "last_name": "B", "email": "same@x.test", "address": "a",
         "district": "d", "city_id": 1, "phone": "p", "active": 1, "create_date": ts(1)}
        for c in (1, 2, 3)
    ]
    films = [
        {"film_id": 1, "title": "A", "language_id": 1, "language": "E", "rental_duration": 3,
         "rental_rate": money("0.00"), "replacement_cost": money("1.00"), "rating": "pg-13"},
        {"film_id": 2, "title": "B", "language_id": 1, "language": "E", "rental_duration": 3,
         "rental_rate": money("1.00"), "replacement_cost": money("1.00"), "rating": "PG"},
    ]
    res = source_rule_results(small_world(spark, rental=rentals, payment=payments, renter=renters, film=films))
    assert _ids(res["DQ-01"], "rental_id") == [2]
    assert _ids(res["DQ-02"], "rental_id") == [3, 4]
    assert _ids(res["DQ-03"], "payment_id") == [1, 2]
    assert _ids(res["DQ-04"], "rental_id") == [5]
    assert _ids(res["DQ-05"], "payment_id") == [3, 4]
    assert _ids(res["DQ-06"], "rental_id") == [5]
    assert [(r.email, r.occurrences) for r in res["DQ-07"].collect()] == [("same@x.test", 3)]
    assert _ids(res["DQ-08"], "film_id") == [1]
    assert _ids(res["DQ-09"], "film_id") == [1]
    assert _ids(res["DQ-10"], "rental_id") == [4]


def test_warehouse_rules_and_constraints(spark):
    wh = build_tables(small_world(spark, rental=[CLEAN]), STRICT)
    assert fact_rental_orphans(wh).count() == 0
    assert constraint_audit(wh).count() == 0
    broken = dict(wh)
    broken["dim_customer"] = wh["dim_customer"].where("customer_key <> 1")
    orphan = fact_rental_orphans(broken).collect()
    assert [(r.rule_id, r.rental_id, r.key_value) for r in orphan] == [("DQ-13a", 1, 1)]
    names = {r.constraint_name for r in constraint_audit(broken).collect()}
    assert "fk_fact_rental_customer" in names and "fk_fact_payment_customer" not in names
    doubled = dict(wh)
    doubled["dim_actor"] = wh["dim_actor"].unionByName(wh["dim_actor"])
    repeats = [r for r in constraint_audit(doubled).collect() if r.table_name == "dim_actor"]
    assert sorted((r.constraint_name, r.bad_value) for r in repeats) == [
        ("pk_dim_actor", "1"), ("pk_dim_actor", "1"), ("uq_dim_actor_actor_id", "1"), ("uq_dim_actor_actor_id", "1")
    ]
    bad = wh["fact_rental"].selectExpr("*").withColumnRenamed("days_overdue", "d").selectExpr("*", "-1 AS days_overdue").drop("d")
    assert negative_overdue(bad).count() == 1
    lenient = build_tables(small_world(spark), LENIENT)
    assert invalid_active_status(lenient["dim_customer"], lenient["dim_staff"]).count() == 0
    relabelled = lenient["dim_staff"].selectExpr("staff_key", "full_name", "'Pending' AS active_status")
    assert invalid_active_status(lenient["dim_customer"], relabelled).count() == 2


def test_contract_validation_flags_failures(spark):
    wh = build_tables(small_world(spark, rental=[CLEAN]), STRICT)
    report = {(r.table_name, r.column_name): r for r in contract_validation(wh).collect()}
    assert report[("dim_film", "rental_rate")].status == "PASS"
    assert report[("dim_film", "rating")].status == "PASS" and report[("dim_film", "rating")].has_nulls
    assert report[("fact_rental", "is_late_return")].status == "PASS"
    dup = dict(wh)
    dup["dim_actor"] = wh["dim_actor"].unionByName(wh["dim_actor"])
    report = {(r.table_name, r.column_name): r for r in contract_validation(dup).collect()}
    assert report[("dim_actor", "actor_key")].status == "FAIL" and not report[("dim_actor", "actor_key")].is_unique


def test_enforce_contract_lists_every_failure(spark):
    import pytest

    from marquee.plans.contracts import ContractViolation, enforce_contract

    wh = build_tables(small_world(spark, rental=[CLEAN]), STRICT)
    assert enforce_contract(wh["dim_customer"], "dim_customer").count() == 8
    lenient = build_tables(small_world(spark), LENIENT)
    with pytest.raises(ContractViolation, match="active_status"):
        enforce_contract(lenient["dim_staff"], "dim_staff")
    with pytest.raises(ContractViolation, match="email: missing"):
        enforce_contract(wh["dim_staff"].drop("email"), "dim_staff")


def test_collation_is_opt_in(spark):
    from marquee.plans.quality import invalid_rating, shared_active_email

    # made-up customers and films for the test
    people = spark.createDataFrame(
        [(1, "Ann@X.test", 1), (2, "ann@x.test", 1), (3, "bob@x.test", 1)], "customer_id long, email string, active int"
    )
    assert shared_active_email(people).count() == 0
    assert [r.occurrences for r in shared_active_email(people, "UNICODE_CI_AI").collect()] == [2]
    films = spark.createDataFrame([(1, "A", "pg-13"), (2, "B", "PG")], "film_id long, title string, rating string")
    assert invalid_rating(films).count() == 1
    assert invalid_rating(films, "UNICODE_CI").count() == 0
