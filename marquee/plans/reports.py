"""Business reports over a loaded warehouse.

Every report takes the warehouse tables as a name-to-DataFrame mapping.
Facts are aggregated on their own before they meet a dimension or another
fact, so nothing is multiplied by a join fan-out, and dimension attributes
are joined to the (much smaller) aggregates.  Rankings end in the natural
id as tie-break; because surrogate keys follow natural-id order, ranking on
the key gives the same order and lets the top-k run before the dimension
lookup.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.measures import rounded_ratio, to_cents
from marquee.operators.topk import top_k

Tables = dict[str, DataFrame]
DEFAULT_AS_OF = dt.date(2024, 1, 31)


def _money(cents_col) -> F.Column:
    return (cents_col.cast("decimal(38,0)") / 100).cast("decimal(22,2)")


def _rentals_by(fr: DataFrame, key: str, name: str = "total_rentals") -> DataFrame:
    return fr.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def _revenue_by(fp: DataFrame, key: str) -> DataFrame:
    return fp.groupBy(key).agg(
        F.sum("payment_amount").cast("decimal(22,2)").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_payments"),
    )


def top_films_by_rentals(wh: Tables, k: int = 10) -> DataFrame:
    """The k most rented films, open rentals included."""
    counts = _rentals_by(wh["fact_rental"], "film_key")
    head = top_k(counts, k, [F.desc("total_rentals"), F.asc("film_key")])
    film = wh["dim_film"].select("film_key", "film_id", F.col("title").alias("film_title"), "rating", "language")
    return head.join(film, "film_key").select(
        "rank", "film_id", "film_title", "rating", "language", "total_rentals"
    ).orderBy("rank")


def _revenue_by_rented_film(wh: Tables) -> DataFrame:
    # A payment has one rental, so the join multiplies none; few rentals have several, so summing up per rental saves nothing.
    paid = wh["fact_payment"].where(F.col("rental_id").isNotNull()).select("rental_id", "payment_amount")
    return _revenue_by(paid.join(wh["fact_rental"].select("rental_id", "film_key"), "rental_id"), "film_key")


def top_films_by_revenue(wh: Tables, k: int = 10, own_film: bool = False) -> DataFrame:
    """The k films earning most, each payment credited to its rental's film.

    With ``own_film`` the payment's own film counts, whether or not its
    rental is in the rental fact.
    """
    if own_film:
        per_film = _revenue_by(wh["fact_payment"].where(F.col("film_key").isNotNull()), "film_key")
    else:
        per_film = _revenue_by_rented_film(wh)
    head = top_k(per_film, k, [F.desc("total_revenue"), F.asc("film_key")])
    film = wh["dim_film"].select("film_key", "film_id", F.col("title").alias("film_title"), "rental_rate", "rating")
    return head.join(film, "film_key").select(
        "rank", "film_id", "film_title", "rental_rate", "rating", "total_revenue",
        F.col("total_payments").cast("long").alias("total_payments"),
    ).orderBy("rank")


def _per_category(wh: Tables, fr: DataFrame) -> DataFrame:
    """Rental-fact rows once per category of their film."""
    return fr.join(wh["bridge_film_category"], "film_key").join(
        wh["dim_category"].select("category_key", "category_name"), "category_key"
    )


def category_popularity(wh: Tables) -> DataFrame:
    """Rentals and distinct renting customers per category; films count in each of their categories."""
    per_pair = wh["fact_rental"].groupBy("film_key", "customer_key").agg(F.count(F.lit(1)).alias("n"))
    return (
        _per_category(wh, per_pair)
        .groupBy("category_key", "category_name")
        .agg(F.sum("n").cast("long").alias("total_rentals"), F.count_distinct("customer_key").alias("unique_customers"))
        .select("category_name", "total_rentals", "unique_customers")
    )


def _store_attrs(wh: Tables) -> DataFrame:
    return wh["dim_store"].select("store_key", "store_id", "city", "country", "manager_full_name")


def store_rentals(wh: Tables) -> DataFrame:
    """Rentals per store (the rented copy's store)."""
    return (
        _rentals_by(wh["fact_rental"], "store_key")
        .join(_store_attrs(wh), "store_key")
        .select("store_id", "city", "country", "manager_full_name", "total_rentals")
    )


def store_revenue(wh: Tables) -> DataFrame:
    """Revenue and payment count per store."""
    return (
        _revenue_by(wh["fact_payment"], "store_key")
        .join(_store_attrs(wh), "store_key")
        .select("store_id", "city", "country", "manager_full_name", "total_revenue", "total_payments")
    )


def _customer_attrs(wh: Tables) -> DataFrame:
    return wh["dim_customer"].select(
        "customer_key", "customer_id", F.col("full_name").alias("customer_name"), "city", "country",
        "active_status",
    )


def top_customers_by_rentals(wh: Tables, k: int = 10) -> DataFrame:
    head = top_k(_rentals_by(wh["fact_rental"], "customer_key"), k, [F.desc("total_rentals"), F.asc("customer_key")])
    return head.join(_customer_attrs(wh), "customer_key").select(
        "rank", "customer_id", "customer_name", "city", "country", "active_status", "total_rentals"
    ).orderBy("rank")


def top_customers_by_revenue(wh: Tables, k: int = 10) -> DataFrame:
    head = top_k(_revenue_by(wh["fact_payment"], "customer_key"), k, [F.desc("total_revenue"), F.asc("customer_key")])
    return head.join(_customer_attrs(wh), "customer_key").select(
        "rank", "customer_id", "customer_name", "city", "country", "active_status", "total_revenue",
        "total_payments",
    ).orderBy("rank")


def monthly_rentals(wh: Tables) -> DataFrame:
    """Rentals per calendar month of the rental date; empty months absent."""
    per_day = _rentals_by(wh["fact_rental"], "date_key_rental", "n").withColumnRenamed("date_key_rental", "date_key")
    return (
        per_day.join(wh["dim_date"].select("date_key", "year", "month_number", "month_name"), "date_key")
        .groupBy("year", "month_number", "month_name")
        .agg(F.sum("n").cast("long").alias("total_rentals"))
    )


def monthly_revenue(wh: Tables) -> DataFrame:
    """Revenue and payments per calendar month of the payment date."""
    per_day = wh["fact_payment"].groupBy("date_key").agg(
        F.sum("payment_amount").alias("amount"), F.count(F.lit(1)).alias("n")
    )
    return (
        per_day.join(wh["dim_date"].select("date_key", "year", "quarter", "month_number", "month_name"), "date_key")
        .groupBy("year", "quarter", "month_number", "month_name")
        .agg(F.sum("amount").cast("decimal(22,2)").alias("total_revenue"), F.sum("n").cast("long").alias("total_payments"))
    )


def staff_performance(wh: Tables) -> DataFrame:
    """Every staff member's rentals, payments and revenue, each fact counted on its own."""
    rentals = _rentals_by(wh["fact_rental"], "staff_key", "total_rentals_processed")
    revenue = _revenue_by(wh["fact_payment"], "staff_key")
    cities = wh["dim_store"].select("store_id", F.col("city").alias("store_city"))
    return (
        wh["dim_staff"]
        .join(cities, "store_id", "left")
        .join(rentals, "staff_key", "left")
        .join(revenue, "staff_key", "left")
        .select(
            "staff_id",
            F.col("full_name").alias("staff_name"),
            "store_city",
            "active_status",
            F.coalesce("total_rentals_processed", F.lit(0)).cast("long").alias("total_rentals_processed"),
            F.coalesce("total_payments", F.lit(0)).cast("long").alias("total_payments_processed"),
            F.coalesce("total_revenue", F.lit(0)).cast("decimal(22,2)").alias("total_revenue_collected"),
        )
    )


def customer_geography(wh: Tables, k: int = 15, collation: str | None = None) -> DataFrame:
    """The k cities with most rentals, their renting customers and those customers' revenue.

    Country and city names group exactly by default; ``collation`` (for
    example ``'UNICODE_CI_AI'``) groups names that differ only in case or
    accents.
    """
    rentals = _rentals_by(wh["fact_rental"], "customer_key")
    revenue = wh["fact_payment"].groupBy("customer_key").agg(F.sum("payment_amount").alias("revenue"))
    place = [F.col("country"), F.col("city")]
    if collation:
        place = [F.collate(c, collation) for c in place]
    customers = wh["dim_customer"].select("customer_key", place[0].alias("country"), place[1].alias("city"))
    per_city = (
        rentals.join(revenue, "customer_key", "left")
        .join(customers, "customer_key")
        .groupBy("country", "city")
        .agg(
            F.count(F.lit(1)).alias("unique_customers"),
            F.sum("total_rentals").cast("long").alias("total_rentals"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("total_revenue"),
        )
    )
    head = top_k(per_city, k, [F.desc("total_rentals"), F.asc("country"), F.asc("city")])
    return head.select("rank", "country", "city", "unique_customers", "total_rentals", "total_revenue").orderBy("rank")


def _returned_by_film(wh: Tables) -> DataFrame:
    return (
        wh["fact_rental"].where(F.col("is_returned") == 1)
        .groupBy("film_key")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("rental_duration_days").alias("timed"),  # without a rental date there is no duration
            F.sum("rental_duration_days").alias("days"),
            F.max("expected_duration_days").alias("allowed"),
            F.sum(F.coalesce("is_late_return", F.lit(0))).alias("late"),
            F.sum("days_overdue").alias("overdue"),
        )
    )


def duration_by_category(wh: Tables) -> DataFrame:
    """Mean actual duration of returned rentals per category, with the longest allowance."""
    return (
        _per_category(wh, _returned_by_film(wh))
        .groupBy("category_key", "category_name")
        .agg(F.sum("days").alias("days"), F.sum("timed").alias("timed"), F.sum("n").alias("n"), F.max("allowed").alias("allowed"))
        .select(
            "category_name",
            rounded_ratio(F.col("days"), F.col("timed")).alias("avg_actual_days"),
            F.col("allowed").cast("int").alias("allowed_days"),
            F.col("n").cast("long").alias("total_rentals"),
        )
    )


def duration_by_category_film(wh: Tables) -> DataFrame:
    """Mean actual duration of returned rentals per category and film."""
    films = wh["dim_film"].select("film_key", "film_id", "title", "rental_duration_days")
    return _per_category(wh, _returned_by_film(wh)).join(films, "film_key").select(
        "category_name",
        "film_id",
        "title",
        F.col("rental_duration_days").cast("int").alias("allowed_duration"),
        rounded_ratio(F.col("days"), F.col("timed")).alias("avg_actual_duration"),
        F.col("n").cast("long").alias("total_rentals"),
    )


def late_films(wh: Tables, k: int = 10, digits: int = 2) -> DataFrame:
    """The k films with the highest rounded share of late returns among returned rentals."""
    per_film = _returned_by_film(wh).where(F.col("late") > 0).select(
        "film_key",
        F.col("n").cast("long").alias("total_rentals"),
        F.col("late").cast("long").alias("late_returns"),
        rounded_ratio(F.col("late"), F.col("n"), digits, scale=100).alias("late_return_pct"),
        rounded_ratio(F.col("overdue"), F.col("timed"), digits).alias("avg_days_overdue"),
    )
    head = top_k(per_film, k, [F.desc("late_return_pct"), F.asc("film_key")])
    films = wh["dim_film"].select("film_key", "film_id", "title", F.col("rental_duration_days").alias("allowed_days"))
    return head.join(films, "film_key").select(
        "rank", "film_id", "title", F.col("allowed_days").cast("int").alias("allowed_days"),
        "total_rentals", "late_returns", "late_return_pct", "avg_days_overdue",
    ).orderBy("rank")


def top_actors(wh: Tables, k: int = 10) -> DataFrame:
    """The k actors whose rented films were rented most."""
    per_film = _rentals_by(wh["fact_rental"], "film_key", "n")
    per_actor = (
        per_film.join(wh["bridge_film_actor"], "film_key")
        .groupBy("actor_key")
        .agg(
            F.count(F.lit(1)).alias("films_in_warehouse"),
            F.sum("n").cast("long").alias("total_rentals_for_their_films"),
        )
    )
    head = top_k(per_actor, k, [F.desc("total_rentals_for_their_films"), F.asc("actor_key")])
    actors = wh["dim_actor"].select("actor_key", "actor_id", F.col("full_name").alias("actor_name"))
    return head.join(actors, "actor_key").select(
        "rank", "actor_id", "actor_name", "films_in_warehouse", "total_rentals_for_their_films"
    ).orderBy("rank")


def store_scorecard(wh: Tables) -> DataFrame:
    """Every store's rentals, revenue, customers and ratios; facts aggregated apart."""
    rentals = wh["fact_rental"].groupBy("store_key").agg(
        F.count(F.lit(1)).alias("total_rentals"),
        F.count_distinct("customer_key").alias("unique_customers"),
        F.sum(F.coalesce("is_late_return", F.lit(0))).alias("total_late_returns"),
    )
    revenue = wh["fact_payment"].groupBy("store_key").agg(F.sum("payment_amount").alias("revenue"))
    joined = _store_attrs(wh).join(rentals, "store_key", "left").join(revenue, "store_key", "left")
    n = F.coalesce("total_rentals", F.lit(0))
    revenue_total = F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)")
    late = F.coalesce("total_late_returns", F.lit(0))
    return joined.select(
        "store_id", "city", "country", "manager_full_name",
        n.cast("long").alias("total_rentals"),
        revenue_total.alias("total_revenue"),
        F.coalesce("unique_customers", F.lit(0)).cast("long").alias("unique_customers"),
        rounded_ratio(to_cents(revenue_total), n, digits=0).alias("_cents_ratio"),
        late.cast("long").alias("total_late_returns"),
        rounded_ratio(late, n, scale=100).alias("late_return_pct"),
    ).select(
        "store_id", "city", "country", "manager_full_name", "total_rentals", "total_revenue",
        "unique_customers",
        (F.col("_cents_ratio") / 100).alias("avg_revenue_per_rental"),
        "total_late_returns", "late_return_pct",
    )


def open_rentals(wh: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Unreturned rentals with film, customer contact and age in days at ``as_of``."""
    open_ = wh["fact_rental"].where(F.col("is_returned") == 0).select(
        "rental_id", "film_key", "customer_key", F.col("date_key_rental").alias("date_key")
    )
    return (
        open_.join(wh["dim_film"].select("film_key", "title", "replacement_cost"), "film_key")
        .join(
            wh["dim_customer"].select(
                "customer_key", F.col("full_name").alias("customer_name"), "email", "phone", "city"
            ),
            "customer_key",
        )
        .join(wh["dim_date"].select("date_key", F.col("full_date").alias("rental_date")), "date_key")
        .select(
            "rental_id", "title", "replacement_cost", "customer_name", "email", "phone", "city",
            "rental_date",
            F.datediff(F.lit(as_of), F.col("rental_date")).alias("days_since_rental"),
        )
    )


def open_rental_exposure(wh: Tables) -> DataFrame:
    """Total replacement value and count of copies out; 0.00 when none."""
    open_ = wh["fact_rental"].where(F.col("is_returned") == 0).select("film_key")
    return open_.join(wh["dim_film"].select("film_key", "replacement_cost"), "film_key").agg(
        F.coalesce(F.sum("replacement_cost"), F.lit(0)).cast("decimal(22,2)").alias("total_replacement_value"),
        F.count(F.lit(1)).alias("unreturned_count"),
    )


# Ageing buckets of open rentals by days past their allowed return, in display order.
AGEING_BUCKETS = ["not yet due", "1-7 days", "8-30 days", "31-90 days", "over 90 days"]


def overdue_ageing(wh: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open rentals per store and ageing bucket (days past the allowed period at ``as_of``),
    with the replacement value of the copies out."""
    open_ = wh["fact_rental"].where(F.col("is_returned") == 0).select(
        "store_key", "film_key", "expected_duration_days", F.col("date_key_rental").alias("date_key")
    )
    days = wh["dim_date"].select("date_key", "full_date")
    late = F.datediff(F.lit(as_of), F.col("full_date")) - F.col("expected_duration_days")
    bucket = (
        F.when(late <= 0, F.lit(AGEING_BUCKETS[0])).when(late <= 7, F.lit(AGEING_BUCKETS[1]))
        .when(late <= 30, F.lit(AGEING_BUCKETS[2])).when(late <= 90, F.lit(AGEING_BUCKETS[3]))
        .otherwise(F.lit(AGEING_BUCKETS[4]))
    )
    per_bucket = (
        open_.join(days, "date_key")
        .join(wh["dim_film"].select("film_key", "replacement_cost"), "film_key")
        .groupBy("store_key", bucket.alias("ageing_bucket"))
        .agg(
            F.count(F.lit(1)).alias("open_rentals"),
            F.sum("replacement_cost").cast("decimal(22,2)").alias("replacement_value"),
        )
    )
    return per_bucket.join(wh["dim_store"].select("store_key", "store_id"), "store_key").select(
        "store_id", "ageing_bucket", "open_rentals", "replacement_value"
    )


def customer_lifetime(wh: Tables) -> DataFrame:
    """Per renting customer: first and last rental day, rentals, revenue, refunds and mean gap between rentals."""
    rentals = wh["fact_rental"].groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("total_rentals"),
        F.min("date_key_rental").alias("first_key"),
        F.max("date_key_rental").alias("last_key"),
    )
    payments = wh["fact_payment"].groupBy("customer_key").agg(
        F.sum("payment_amount").alias("revenue"),
        F.sum(F.when(F.col("payment_amount") < 0, F.col("payment_amount"))).alias("refunds"),
    )
    first = wh["dim_date"].select(F.col("date_key").alias("first_key"), F.col("full_date").alias("first_rental_date"))
    last = wh["dim_date"].select(F.col("date_key").alias("last_key"), F.col("full_date").alias("last_rental_date"))
    joined = (
        rentals.join(payments, "customer_key", "left")
        .join(first, "first_key")
        .join(last, "last_key")
        .join(wh["dim_customer"].select("customer_key", "customer_id", F.col("full_name").alias("customer_name")), "customer_key")
    )
    span = F.datediff("last_rental_date", "first_rental_date")
    return joined.select(
        "customer_id", "customer_name", "first_rental_date", "last_rental_date",
        F.col("total_rentals").cast("long").alias("total_rentals"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("total_revenue"),
        F.coalesce("refunds", F.lit(0)).cast("decimal(22,2)").alias("refunds"),
        F.when(F.col("total_rentals") > 1, rounded_ratio(span, F.col("total_rentals") - 1)).alias("avg_days_between_rentals"),
    )


def category_monthly_trend(wh: Tables) -> DataFrame:
    """Rentals (by rental month) and revenue (by payment month, credited to the rental's film)
    per category and month; films count in each of their categories."""
    dates = wh["dim_date"].select("date_key", "year", "month_number")
    rentals = (
        wh["fact_rental"].groupBy("film_key", F.col("date_key_rental").alias("date_key")).agg(F.count(F.lit(1)).alias("n"))
        .join(dates, "date_key")
        .groupBy("film_key", "year", "month_number").agg(F.sum("n").alias("n"))
    )
    paid = (
        wh["fact_payment"].where(F.col("rental_id").isNotNull())
        .select("rental_id", "date_key", "payment_amount")
        .join(wh["fact_rental"].select("rental_id", "film_key"), "rental_id")  # one rental each, so none is multiplied
        .join(dates, "date_key")
        .groupBy("film_key", "year", "month_number").agg(F.sum("payment_amount").alias("amount"))
    )
    per_film = rentals.join(paid, ["film_key", "year", "month_number"], "full")
    return (
        _per_category(wh, per_film)
        .groupBy("category_key", "category_name", "year", "month_number")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rentals"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("total_revenue"),
        )
        .select("category_name", "year", "month_number", "total_rentals", "total_revenue")
    )


def cross_store_rentals(wh: Tables) -> DataFrame:
    """Rentals served by staff of another store than the rented copy's, per (copy store, staff store).

    Sizes how much the choice of store attribution (copy's store or staff
    member's store) moves between stores.
    """
    staff_home = wh["dim_staff"].select("staff_key", F.col("store_id").alias("staff_store_id"))
    copy_store = wh["dim_store"].select("store_key", F.col("store_id").alias("copy_store_id"))
    per_pair = (
        wh["fact_rental"].groupBy("store_key", "staff_key").agg(F.count(F.lit(1)).alias("n"))
        .join(copy_store, "store_key")
        .join(staff_home, "staff_key")
        .where(~F.col("copy_store_id").eqNullSafe(F.col("staff_store_id")))
    )
    return per_pair.groupBy("copy_store_id", "staff_store_id").agg(
        F.sum("n").cast("long").alias("rentals"),
        F.count(F.lit(1)).alias("staff_members"),
    )


REPORTS = {
    "rpt_top_films_by_rentals": top_films_by_rentals,
    "rpt_top_films_by_revenue": top_films_by_revenue,
    "rpt_category_popularity": category_popularity,
    "rpt_store_rentals": store_rentals,
    "rpt_store_revenue": store_revenue,
    "rpt_top_customers_by_rentals": top_customers_by_rentals,
    "rpt_top_customers_by_revenue": top_customers_by_revenue,
    "rpt_monthly_rentals": monthly_rentals,
    "rpt_monthly_revenue": monthly_revenue,
    "rpt_staff_performance": staff_performance,
    "rpt_customer_geography": customer_geography,
    "rpt_duration_by_category": duration_by_category,
    "rpt_duration_by_category_film": duration_by_category_film,
    "rpt_late_films": late_films,
    "rpt_top_actors": top_actors,
    "rpt_store_scorecard": store_scorecard,
    "rpt_open_rentals": open_rentals,
    "rpt_open_rental_exposure": open_rental_exposure,
}

# Over the lenient warehouse, whose payments name their film even if their rental was dropped.
LENIENT_REPORTS = REPORTS | {
    "rpt_top_films_by_revenue": partial(top_films_by_revenue, own_film=True),
    "rpt_late_films": partial(late_films, digits=1),
}

# Columns that identify a report's rows; ranked reports have their rank.
REPORT_KEYS = {
    "rpt_category_popularity": ["category_name"],
    "rpt_store_rentals": ["store_id"],
    "rpt_store_revenue": ["store_id"],
    "rpt_monthly_rentals": ["year", "month_number"],
    "rpt_monthly_revenue": ["year", "month_number"],
    "rpt_staff_performance": ["staff_id"],
    "rpt_duration_by_category": ["category_name"],
    "rpt_duration_by_category_film": ["category_name", "film_id"],
    "rpt_store_scorecard": ["store_id"],
    "rpt_open_rentals": ["rental_id"],
    "rpt_open_rental_exposure": [],
}


def figures(reports: Tables) -> DataFrame:
    """All numbers of several reports in one long table: report, row, measure and value."""
    def of_report(name: str, report: DataFrame) -> DataFrame:
        key = REPORT_KEYS.get(name, ["rank"])
        numbers = [f.name for f in report.schema if isinstance(f.dataType, T.NumericType) and f.name not in key]
        rows = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers]
        row_key = F.concat_ws("|", *[F.col(c).cast("string") for c in key]) if key else F.lit("")
        return report.select(F.lit(name).alias("report_name"), row_key.alias("row_key"), F.inline(F.array(*rows)))

    return reduce(DataFrame.unionByName, [of_report(name, report) for name, report in reports.items()])


def refund_report(wh: Tables) -> DataFrame:
    """Refunds and zero payments per store and month, and the share of revenue that refunds offset."""
    paid = F.col("payment_amount")
    month = [F.floor(F.col("date_key") / 10_000).cast("int").alias("year"), (F.floor(F.col("date_key") / 100) % 100).cast("int").alias("month_number")]
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(22,2)")
    per_month = wh["fact_payment"].groupBy("store_key", *month).agg(
        F.count_if(paid < 0).alias("refunds"),
        F.count_if(paid == 0).alias("zero_payments"),
        money(F.when(paid < 0, -paid)).alias("refunded_amount"),
        F.sort_array(F.collect_set(F.when(paid <= 0, F.col("rental_id")))).alias("rental_ids"),
        money(F.when(paid > 0, paid)).alias("gross_revenue"),
    )
    share = F.when(F.col("gross_revenue") > 0, F.col("refunded_amount").cast("double") / F.col("gross_revenue").cast("double"))
    return (
        per_month.where("refunds + zero_payments > 0").join(wh["dim_store"].select("store_key", "store_id"), "store_key")
        .select("store_id", "year", "month_number", "refunds", "zero_payments", "refunded_amount", "rental_ids", "gross_revenue", share.alias("refund_share"))
    )


def film_utilisation(rentals: DataFrame, inventory: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Days that a film's copies were out, per month, against the days that they could have been.

    A copy is out from the rental day up to the day before its return, or
    through ``as_of``. Each stay is cut into months, and its days in a month are
    the bits of one number, so overlapping stays of a copy are united by OR and
    no day is ever a row.
    """
    day = lambda c: F.col(c).cast("date")
    last = F.lit(as_of)
    spans = (
        rentals.where("rental_date is not null and (return_date is null or return_date >= rental_date)")
        .select("inventory_id", day("rental_date").alias("start"), F.least(F.coalesce(F.date_sub(day("return_date"), 1), last), last).alias("end"))
        .where("start <= end")
        .withColumn("month", F.explode(F.expr("sequence(trunc(start, 'month'), trunc(end, 'month'), interval 1 month)")))
        .withColumn("from_day", F.dayofmonth(F.greatest("start", "month")))
        .withColumn("to_day", F.dayofmonth(F.least(F.col("end"), F.last_day("month"))))
    )
    days = F.expr("shiftleft(2L, to_day) - shiftleft(1L, from_day)")  # bits from_day to to_day
    per_copy = spans.groupBy("inventory_id", "month").agg(F.bit_count(F.bit_or(days)).cast("long").alias("days"))
    rented = per_copy.join(inventory, "inventory_id").groupBy("film_id", "month").agg(F.sum("days").alias("rented_days"))
    first = F.trunc(F.min(day("rental_date")), "month")
    begin = F.lit(rentals.agg(first).first()[0]).cast("date")
    months = F.when(begin <= last, F.sequence(begin, F.trunc(last, "month"), F.expr("interval 1 month")))  # none if all rentals are later
    copies = inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies")).withColumn("month", F.explode(months))
    available = F.col("copies") * F.dayofmonth(F.last_day("month"))
    rented_days = F.coalesce("rented_days", F.lit(0))
    return copies.join(rented, ["film_id", "month"], "left").select(
        "film_id", F.year("month").alias("year"), F.month("month").alias("month_number"), "copies",
        rented_days.alias("rented_days"), available.alias("available_days"), (rented_days / available).alias("utilisation"),
    )


def retention_cohorts(wh: Tables) -> DataFrame:
    """Customers who rent again in later months, by the month of their first rental."""
    month = F.trunc(F.to_date(F.col("date_key_rental").cast("string"), "yyyyMMdd"), "month")
    active = wh["fact_rental"].select("customer_key", month.alias("month")).distinct()
    cohorts = active.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    counts = active.join(cohorts, "customer_key").groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_customers", "active_customers", (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
    )
