"""Physical plans stay JVM-side and avoid pair explosions; filters and projections reach the scans."""

from __future__ import annotations

import contextlib
import io

import pytest
from builders import data_dir, small_world

from marquee.plans import jobs, warehouse
from marquee.plans import reports as R
from marquee.plans.current import current_rentals

# Jobs over growing tables; one-row summaries, which cross-join single-row aggregates, are left out.
CHECKED = [
    "fact_rental_strict", "fact_payment_lenient", "rpt_category_popularity", "rpt_store_scorecard",
    "rpt_customer_geography", "rpt_top_actors", "rpt_open_rentals", "source_profile", "dq_unreachable_film_or_store",
    "warehouse_constraint_audit", "rental_rule_differences", "approx_duration_percentiles_by_category",
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", CHECKED)
def test_no_python_udf_or_cartesian(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan, f"{name} plans {marker}"


def test_report_filter_and_columns_reach_the_scan(spark):
    plan = _plan(jobs.rpt_open_rentals(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(is_returned), EqualTo(is_returned,0)" in plan
    fact_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "is_returned" in line]
    assert fact_scan and "days_overdue" not in fact_scan[0]


def test_tables_built_to_be_read_share_stored_inputs(spark, monkeypatch):
    """Rentals and payments are brought down to one row per id once, not by each table that reads them."""
    seen = {}

    class Stop(Exception):
        pass

    def stop(sources, profile, prepared=None):
        seen.update(prepared or {})
        raise Stop

    monkeypatch.setattr(warehouse, "build_tables", stop)
    monkeypatch.setattr(warehouse.Warehouse, "locations", lambda self: {})
    with pytest.raises(Stop):
        warehouse.loaded_warehouse(spark, data_dir("sf0.001"))
    assert seen and all("Aggregate" not in _plan(seen[name]) for name in ("rentals", "payments"))


def test_latest_version_carries_each_column_once(spark):
    """What is sorted and shuffled to find current rentals holds no column twice."""
    rental = small_world(spark)["rental"]
    partial = next(line for line in _plan(current_rentals(rental)).splitlines() if "partial_max(struct(" in line)
    assert partial.count("last_update#") == partial.count("return_date#") == 1


@pytest.mark.parametrize("name", ["category_monthly_trend", "rpt_top_films_by_revenue"])
def test_payments_meet_their_rentals_without_a_sum_per_rental(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    keys = [line for line in plan.splitlines() if line.startswith("Keys ")]
    assert keys and not [line for line in keys if "[rental_id#" in line]


def test_days_of_rentals_are_no_rows(spark):
    """Utilisation cuts a stay into months, and never into days."""
    world = small_world(spark)
    plan = _plan(R.film_utilisation(world["rental"], world["inventory"]))
    assert "explode(days" not in plan and "bit_or(" in plan


@pytest.mark.parametrize("name", ["dq_nonpositive_payment", "dq_unknown_payer_or_staff"])
def test_copies_are_dropped_among_violations_only(spark, name):
    """Payments are filtered before they are brought down to one row per id."""
    tree = _plan(getattr(jobs, name)(spark, data_dir("sf0.001"))).split("\n\n")[0]
    order = [line for line in tree.splitlines() if "Filter" in line or "Aggregate" in line]
    assert "Aggregate" in order[0] and "Filter" in order[-1]
