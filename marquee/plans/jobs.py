"""Entry points: one function per job, each taking (spark, source_root).

``source_root`` is a folder holding one Parquet dataset per source table.
Builders return their table as planned from the sources; reports, audits
and reconciliation read a stored warehouse, which is built if there is none
for the source folder (see :func:`marquee.plans.warehouse.loaded_warehouse`).
Jobs that store results write below the shared scratch folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans import LENIENT, STRICT, approx, differences, history, profiling, quality, quarantine, reconcile, reports
from marquee.plans.activity import monthly_renters, renters_by_period
from marquee.plans.batches import PaymentBatches
from marquee.plans.contracts import column_limits, constraint_audit, contract_validation
from marquee.plans.current import current_customers, current_rentals, distinct_payments
from marquee.plans.damaged_lines import load_lines
from marquee.plans.dimensions import (
    bridge_film_actor as _bridge_film_actor,
    bridge_film_category as _bridge_film_category,
    dim_actor,
    dim_category as _dim_category,
    dim_customer,
    dim_date_dense as _dim_date_dense,
    dim_date_observed as _dim_date_observed,
    dim_film,
    dim_staff,
    dim_store,
)
from marquee.plans.facts import fact_payment, fact_rental
from marquee.plans.increments import IncrementalWarehouse
from marquee.plans.outputs import OutputStore
from marquee.plans.refresh import refresh_lenient, refresh_strict
from marquee.plans.residence import revenue_by_residence as _revenue_by_residence
from marquee.plans.stock import payback, stock_need
from marquee.plans.text_delivery import load_text
from marquee.operators.staging import staged
from marquee.plans.warehouse import default_warehouse, loaded_warehouse
from marquee.session import scratch_path
from marquee.sources.reader import load_sources, read_source, source_path
from marquee.sources.schemas import SOURCE_TABLES
from marquee.streaming.incremental import (
    PaymentFactUpdater,
    RentalFactUpdater,
    customer_state_table,
    payment_state_table,
    rental_state_table,
)
from marquee.streaming.streams import daily_revenue, exact_glob, hourly_rentals, open_rentals_by_store
from marquee.streaming.tables import KeyRangeTable, ProgressLog, VersionedTable


def _src(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return load_sources(spark, root, names)


def _strict(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return loaded_warehouse(spark, root, STRICT).tables()


def _tag(root: str) -> str:
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]


def _store(spark: SparkSession, root: str, area: str) -> OutputStore:
    """Published outputs of one job for one source folder, below the scratch folder."""
    return OutputStore(spark, scratch_path(spark, "outputs", _tag(root), area))


def _publish_one(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    store = _store(spark, root, name)
    store.publish({name: df})
    return store.read(name)


# ---------------------------------------------------------------- dimensions

def dim_date_dense(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root, "rental", "payment")
    return _dim_date_dense(current_rentals(s["rental"]), s["payment"])


def dim_date_observed(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root, "rental", "payment")
    return _dim_date_observed(current_rentals(s["rental"]), s["payment"])


def dim_customer_strict(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root, "renter", "city")
    return dim_customer(current_customers(s["renter"]), s["city"], STRICT)


def dim_customer_lenient(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root, "renter", "city")
    return dim_customer(current_customers(s["renter"]), s["city"], LENIENT)


def dim_film_strict(spark: SparkSession, root: str) -> DataFrame:
    return dim_film(read_source(spark, root, "film"), STRICT)


def dim_film_lenient(spark: SparkSession, root: str) -> DataFrame:
    return dim_film(read_source(spark, root, "film"), LENIENT)


def dim_category(spark: SparkSession, root: str) -> DataFrame:
    return _dim_category(read_source(spark, root, "category"))


def dim_actor_strict(spark: SparkSession, root: str) -> DataFrame:
    return dim_actor(read_source(spark, root, "actor"), STRICT)


def dim_actor_lenient(spark: SparkSession, root: str) -> DataFrame:
    return dim_actor(read_source(spark, root, "actor"), LENIENT)


def dim_store_strict(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root, "store", "staff", "city")
    return dim_store(s["store"], s["staff"], s["city"], STRICT)


def dim_store_lenient(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root, "store", "staff", "city")
    return dim_store(s["store"], s["staff"], s["city"], LENIENT)


def dim_staff_strict(spark: SparkSession, root: str) -> DataFrame:
    return dim_staff(read_source(spark, root, "staff"), STRICT)


def dim_staff_lenient(spark: SparkSession, root: str) -> DataFrame:
    return dim_staff(read_source(spark, root, "staff"), LENIENT)


def bridge_film_category(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root, "film_category", "film", "category")
    return _bridge_film_category(s["film_category"], dim_film(s["film"], STRICT), _dim_category(s["category"]))


def bridge_film_actor(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root, "film_actor", "film", "actor")
    return _bridge_film_actor(s["film_actor"], dim_film(s["film"], STRICT), dim_actor(s["actor"], STRICT))


# ---------------------------------------------------------------- facts

def _fact_inputs(spark: SparkSession, root: str, profile: str):
    s = _src(spark, root, "rental", "payment", "inventory", "renter", "city", "film", "store", "staff")
    rentals = current_rentals(s["rental"])
    dims = (
        dim_customer(current_customers(s["renter"]), s["city"], profile),
        dim_film(s["film"], profile),
        dim_store(s["store"], s["staff"], s["city"], profile),
        dim_staff(s["staff"], profile),
    )
    return s, rentals, dims


def _fact_rental(spark: SparkSession, root: str, profile: str) -> DataFrame:
    s, rentals, (cust, film, store, staff) = _fact_inputs(spark, root, profile)
    return fact_rental(rentals, s["inventory"], cust, film, store, staff, profile)


def _fact_payment(spark: SparkSession, root: str, profile: str) -> DataFrame:
    s, rentals, (cust, film, store, staff) = _fact_inputs(spark, root, profile)
    return fact_payment(distinct_payments(s["payment"]), rentals, s["inventory"], cust, film, store, staff, profile)


def fact_rental_strict(spark: SparkSession, root: str) -> DataFrame:
    return _fact_rental(spark, root, STRICT)


def fact_rental_lenient(spark: SparkSession, root: str) -> DataFrame:
    return _fact_rental(spark, root, LENIENT)


def fact_payment_strict(spark: SparkSession, root: str) -> DataFrame:
    return _fact_payment(spark, root, STRICT)


def fact_payment_lenient(spark: SparkSession, root: str) -> DataFrame:
    return _fact_payment(spark, root, LENIENT)


# ---------------------------------------------------------------- current state

def rental_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current rentals computed in one batch pass over the feed."""
    return current_rentals(read_source(spark, root, "rental"))


def renter_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current customers computed in one batch pass over the feed."""
    return current_customers(read_source(spark, root, "renter"))


# ---------------------------------------------------------------- warehouse refresh and summaries

def warehouse_refresh_strict(spark: SparkSession, root: str) -> DataFrame:
    return refresh_strict(spark, root, default_warehouse(spark, root, STRICT))


def warehouse_refresh_lenient(spark: SparkSession, root: str) -> DataFrame:
    wh = default_warehouse(spark, root, LENIENT)
    return refresh_lenient(spark, root, wh, scratch_path(spark, "outputs", _tag(root), "lenient_validation"))


def warehouse_table_list(spark: SparkSession, root: str) -> DataFrame:
    """Tables of the strict warehouse namespace with their comments."""
    wh = loaded_warehouse(spark, root, STRICT)
    wh.register_missing()
    listed = spark.catalog.listTables(wh.namespace)
    rows = [(t.name, t.description) for t in listed]
    return spark.createDataFrame(rows, "table_name string, table_comment string")


def build_stats(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.build_stats(_strict(spark, root))


def load_status_lines(spark: SparkSession, root: str) -> DataFrame:
    wh = loaded_warehouse(spark, root, STRICT)
    counts = None
    for name, df in wh.tables().items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return reconcile.load_status_lines(counts)


def payment_totals(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.payment_totals(read_source(spark, root, "payment"), _strict(spark, root)["fact_payment"])


def warehouse_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.reconciliation(_src(spark, root, "rental", "payment"), _strict(spark, root))


def warehouse_contract_validation(spark: SparkSession, root: str) -> DataFrame:
    return _publish_one(spark, root, "contract_validation", contract_validation(_strict(spark, root)))


def warehouse_constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    return constraint_audit(_strict(spark, root))


def warehouse_column_limits(spark: SparkSession, root: str) -> DataFrame:
    """Values that a database with the declared column lengths and NOT NULL rules would refuse."""
    return column_limits(_strict(spark, root))


# ---------------------------------------------------------------- history and text deliveries

def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each customer with its period of validity."""
    return history.customer_history(read_source(spark, root, "renter"))


def text_load(spark: SparkSession, root: str, delivered: dict[str, DataFrame]) -> DataFrame:
    """Store tables delivered as text in their declared types and account for every value."""
    return load_text(delivered, _store(spark, root, "text_delivery"))


def damaged_lines_load(spark: SparkSession, root: str, lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Store the good lines of a delimited text file in their declared types, and the broken ones with what is wrong."""
    return load_lines(lines, schema, _store(spark, root, "damaged_lines"))


# ---------------------------------------------------------------- source profiling

def _all_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return load_sources(spark, root, SOURCE_TABLES)


def source_extract(spark: SparkSession, root: str) -> DataFrame:
    return profiling.source_extract(spark, root, _store(spark, root, "staging"))


def source_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.source_profile(_all_sources(spark, root))


def null_counts_by_column(spark: SparkSession, root: str) -> DataFrame:
    return profiling.null_counts(_all_sources(spark, root))


def column_overview(spark: SparkSession, root: str) -> DataFrame:
    return profiling.column_overview(_all_sources(spark, root))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return profiling.duplicate_rows(_all_sources(spark, root))


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five rentals and payments beside their column types."""
    s = _src(spark, root, "rental", "payment")
    return profiling.table_preview(s["rental"], "rental").unionByName(profiling.table_preview(s["payment"], "payment"))


# ---------------------------------------------------------------- quality rules

def _source_rule(rule_id: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        names, _ = quality.SOURCE_RULES[rule_id]
        return quality.source_rule_results(_src(spark, root, *names))[rule_id]
    return run


dq_rental_date_missing = _source_rule("DQ-01")
dq_return_before_rental = _source_rule("DQ-02")
dq_nonpositive_payment = _source_rule("DQ-03")
dq_unknown_inventory = _source_rule("DQ-04")
dq_unknown_payer_or_staff = _source_rule("DQ-05")
dq_unreachable_film_or_store = _source_rule("DQ-06")
dq_shared_active_email = _source_rule("DQ-07")
dq_nonpositive_rental_rate = _source_rule("DQ-08")
dq_invalid_rating = _source_rule("DQ-09")
dq_negative_duration = _source_rule("DQ-10")


def source_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    src = _src(spark, root, *quality.SOURCE_RULE_TABLES)
    gate = quality.source_quality_gate(src, staged(current_rentals(src["rental"]), "current-rentals"))
    return _publish_one(spark, root, "source_quality_gate", gate)


def dq_rental_count_gap(spark: SparkSession, root: str) -> DataFrame:
    return quality.rental_count_gap(current_rentals(read_source(spark, root, "rental")), _strict(spark, root)["fact_rental"])


def dq_revenue_gap(spark: SparkSession, root: str) -> DataFrame:
    payments = distinct_payments(read_source(spark, root, "payment"))
    return quality.revenue_gap(payments, _strict(spark, root)["fact_payment"])


def dq_fact_rental_orphans(spark: SparkSession, root: str) -> DataFrame:
    return quality.fact_rental_orphans(_strict(spark, root))


def _lenient_people(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    s = _src(spark, root, "renter", "city", "staff")
    return dim_customer(current_customers(s["renter"]), s["city"], LENIENT), dim_staff(s["staff"], LENIENT)


def dq_invalid_active_status(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_active_status(*_lenient_people(spark, root))


def dq_negative_overdue(spark: SparkSession, root: str) -> DataFrame:
    return quality.negative_overdue(_strict(spark, root)["fact_rental"])


def warehouse_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    audit = quality.warehouse_quality_audit(
        _src(spark, root, "rental", "payment"), _strict(spark, root), *_lenient_people(spark, root)
    )
    return _publish_one(spark, root, "warehouse_quality_audit", audit)


# ---------------------------------------------------------------- reports

def _report(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return reports.REPORTS[name](_strict(spark, root))
    run.__name__ = name
    return run


rpt_top_films_by_rentals = _report("rpt_top_films_by_rentals")
rpt_top_films_by_revenue = _report("rpt_top_films_by_revenue")
rpt_category_popularity = _report("rpt_category_popularity")
rpt_store_rentals = _report("rpt_store_rentals")
rpt_store_revenue = _report("rpt_store_revenue")
rpt_top_customers_by_rentals = _report("rpt_top_customers_by_rentals")
rpt_top_customers_by_revenue = _report("rpt_top_customers_by_revenue")
rpt_monthly_rentals = _report("rpt_monthly_rentals")
rpt_monthly_revenue = _report("rpt_monthly_revenue")
rpt_staff_performance = _report("rpt_staff_performance")
rpt_customer_geography = _report("rpt_customer_geography")
rpt_duration_by_category = _report("rpt_duration_by_category")
rpt_duration_by_category_film = _report("rpt_duration_by_category_film")
rpt_late_films = _report("rpt_late_films")
rpt_top_actors = _report("rpt_top_actors")
rpt_store_scorecard = _report("rpt_store_scorecard")
rpt_open_rentals = _report("rpt_open_rentals")
rpt_open_rental_exposure = _report("rpt_open_rental_exposure")


def rental_overdue_ageing(spark: SparkSession, root: str) -> DataFrame:
    """Open rentals and value at risk per store and overdue bucket at 2024-01-31."""
    return reports.overdue_ageing(_strict(spark, root))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """First and last rental, rentals, revenue, refunds and rental cadence per renting customer."""
    return reports.customer_lifetime(_strict(spark, root))


def category_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Rentals and revenue per category and month."""
    return reports.category_monthly_trend(_strict(spark, root))


def staff_cross_store_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Rentals served across stores, per (copy store, staff store) pair."""
    return reports.cross_store_rentals(_strict(spark, root))


def refund_report(spark: SparkSession, root: str) -> DataFrame:
    """Refunds and zero payments per store and month."""
    return reports.refund_report(_strict(spark, root))


def film_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Share of the days that each film's copies were out, per month up to 2024-01-31."""
    s = _src(spark, root, "rental", "inventory")
    rentals = current_rentals(s["rental"]).select("inventory_id", "rental_date", "return_date")
    return reports.film_utilisation(staged(rentals, "rental-periods"), s["inventory"])


def film_stock_need(spark: SparkSession, root: str) -> DataFrame:
    """Most copies out at once and days without any left, per store and film, up to 2024-01-31."""
    s = _src(spark, root, "rental", "inventory")
    return stock_need(current_rentals(s["rental"]), s["inventory"])


def film_payback(spark: SparkSession, root: str) -> DataFrame:
    """What each film's copies cost and earned, and the day on which they had paid for themselves."""
    return payback(_strict(spark, root), read_source(spark, root, "inventory"))


def active_renters_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Store a bitmap of renting customers per store and month, and count customers of all longer periods from those."""
    return renters_by_period(_publish_one(spark, root, "monthly_renters", monthly_renters(_strict(spark, root))))


def customer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Customers who keep renting, by the month of their first rental."""
    return reports.retention_cohorts(_strict(spark, root))


COUNTRY_REVENUE = """
SELECT c.country, d.year, d.quarter, CAST(sum(p.payment_amount) AS DECIMAL(22,2)) AS total_revenue,
       count(*) AS total_payments, count(DISTINCT p.customer_key) AS paying_customers
FROM fact_payment p JOIN dim_customer c USING (customer_key) JOIN dim_date d USING (date_key)
GROUP BY c.country, d.year, d.quarter
"""


def stored_warehouse_sql(spark: SparkSession, root: str, statement: str = COUNTRY_REVENUE) -> DataFrame:
    """Answer a SQL statement from the stored strict warehouse; by default, revenue by country and quarter."""
    session = spark.newSession()  # its views don't replace those of the caller
    loaded_warehouse(session, root, STRICT).register_views()
    return session.sql(statement)


def report_pack(spark: SparkSession, root: str) -> DataFrame:
    """Run every report over the stored warehouse and store each as its own table."""
    wh = _strict(spark, root)
    store = _store(spark, root, "reports")
    store.publish({name: build(wh) for name, build in reports.REPORTS.items()})
    rows = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report_name"), "row_count")
        for name, df in store.read_all(list(reports.REPORTS)).items()
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def report_pack_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Run every report over the lenient warehouse, store each as its own table and return all figures."""
    wh = loaded_warehouse(spark, root, LENIENT).tables()
    store = _store(spark, root, "reports_lenient")
    store.publish({name: build(wh) for name, build in reports.LENIENT_REPORTS.items()})
    return reports.figures(store.read_all(list(reports.LENIENT_REPORTS)))


# ---------------------------------------------------------------- approximate, quarantine, comparison

def approx_unique_customers_by_category(spark: SparkSession, root: str) -> DataFrame:
    return approx.unique_customers_by_category(_strict(spark, root))


def approx_monthly_distinct_renters(spark: SparkSession, root: str) -> DataFrame:
    return approx.monthly_distinct_renters(read_source(spark, root, "rental"))


def approx_duration_percentiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root, "rental", "inventory", "film_category", "category")
    return approx.duration_percentiles_by_category(s["rental"], s["inventory"], s["film_category"], s["category"])


def payment_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Classify delivered payments; clean ones and rejects go to separate tables."""
    s = _src(spark, root, "payment", "renter", "staff", "rental")
    classified = quarantine.classify_payments(s["payment"], s["renter"], s["staff"], s["rental"])
    classified = staged(classified, "classified-payments")
    quarantine.write_split(classified, _store(spark, root, "payment_quarantine"), drop=["copies"])
    return classified.select("payment_id", "copies", "reason")


def payment_batch_load(spark: SparkSession, root: str) -> DataFrame:
    """Append each staff member's daily takings to the stored payments, unless one of them breaks the contract."""
    s = _src(spark, root, "payment", "renter", "staff")
    batches = PaymentBatches(spark, scratch_path(spark, "outputs", _tag(root), "payment_batches"))
    return batches.load(distinct_payments(s["payment"]), s["renter"], s["staff"])


def revenue_by_residence(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by the city and country where customers lived when they paid, with subtotals."""
    s = _src(spark, root, "payment", "renter", "city")
    return _revenue_by_residence(distinct_payments(s["payment"]), s["renter"], s["city"])


def rental_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Classify current rentals; clean ones and rejects go to separate tables."""
    s = _src(spark, root, "rental", "inventory", "renter", "staff")
    classified = quarantine.classify_rentals(s["rental"], s["inventory"], s["renter"], s["staff"])
    classified = staged(classified, "classified-rentals")
    quarantine.write_split(classified, _store(spark, root, "rental_quarantine"), drop=[])
    return classified.select("rental_id", "versions", "reason")


def rental_rule_differences(spark: SparkSession, root: str) -> DataFrame:
    """Rentals on which the stored strict rental fact and a lenient build disagree."""
    return differences.rental_rule_differences(_strict(spark, root)["fact_rental"], fact_rental_lenient(spark, root))




# ---------------------------------------------------------------- incremental merges and streams

def _state_folder(spark: SparkSession, root: str, name: str) -> str:
    return scratch_path(spark, "state", _tag(root), name)


def _ranges(spark: SparkSession, root: str, name: str, key: str) -> KeyRangeTable:
    return KeyRangeTable(spark, f"{_state_folder(spark, root, name)}/table", key)


def _progress(spark: SparkSession, root: str, name: str) -> ProgressLog:
    return ProgressLog(spark, f"{_state_folder(spark, root, name)}/progress")


def _checkpoint(spark: SparkSession, root: str, name: str) -> str:
    return scratch_path(spark, "streams", _tag(root), name)


def rental_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge new rental feed rows into the persistent current-rental table and return it."""
    table = rental_state_table(_ranges(spark, root, "rental_state", "rental_id"), _progress(spark, root, "rental_state"))
    return table.apply(read_source(spark, root, "rental"))


def renter_scd1_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge new customer versions into the persistent customer table (type-1) and return it."""
    table = customer_state_table(
        _ranges(spark, root, "customer_state", "customer_id"), _progress(spark, root, "customer_state")
    )
    return table.apply(read_source(spark, root, "renter"))


def fact_rental_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Apply new rental feed rows to the stored strict rental fact in place."""
    rentals = rental_state_table(_ranges(spark, root, "fact_rentals", "rental_id"), _progress(spark, root, "fact_rentals"))
    updater = RentalFactUpdater(rentals, _strict(spark, root), read_source(spark, root, "inventory"))
    return updater.apply(read_source(spark, root, "rental"))


def fact_payment_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Append new payments to the stored strict payment fact, refreshing films of changed rentals."""
    rentals, payments = "fact_payment_rentals", "fact_payments"
    updater = PaymentFactUpdater(
        rental_state_table(_ranges(spark, root, rentals, "rental_id"), _progress(spark, root, rentals)),
        payment_state_table(_ranges(spark, root, payments, "payment_id"), _progress(spark, root, payments)),
        _strict(spark, root), read_source(spark, root, "inventory"),
    )
    return updater.apply(read_source(spark, root, "rental"), read_source(spark, root, "payment"))


def warehouse_refresh_incremental(spark: SparkSession, root: str, opening: dt.datetime = dt.datetime(2023, 7, 1)) -> DataFrame:
    """Load rows from before ``opening`` into a stored warehouse, then apply all others; returns what the last load changed."""
    wh = IncrementalWarehouse(spark, _state_folder(spark, root, "warehouse"))
    sources = load_sources(spark, root)
    wh.load(sources, before=opening)
    return wh.load(sources)


def open_rentals_by_store_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the rental feed into open-copies-per-store counts."""
    return open_rentals_by_store(
        spark, exact_glob(source_path(root, "rental")), read_source(spark, root, "inventory"),
        _state_folder(spark, root, "open_rentals_by_store"), _checkpoint(spark, root, "open_rentals_by_store"),
    )


def hourly_rentals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the rental feed into rentals per store and hour."""
    return hourly_rentals(
        spark, exact_glob(source_path(root, "rental")), read_source(spark, root, "inventory"),
        _state_folder(spark, root, "hourly_rentals"), _checkpoint(spark, root, "hourly_rentals"),
    )


def daily_revenue_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the payment feed into revenue per payment day, resent payments once."""
    return daily_revenue(
        spark, exact_glob(source_path(root, "payment")), VersionedTable(spark, _state_folder(spark, root, "daily_revenue")),
        _checkpoint(spark, root, "daily_revenue"),
    )


__all__ = [name for name in dir() if not name.startswith("_")]
