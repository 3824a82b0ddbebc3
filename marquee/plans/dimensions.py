"""Dimension and bridge builders.

Each dimension numbers its rows 1..N in ascending natural id.  ``strict``
trims space characters only, keeps case, labels every status other than 1
inactive and drops rows whose parent is missing; ``lenient`` title-cases
names, fills defaults and keeps every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.calendar import calendar_columns
from marquee.functions.text import capitalize, full_name, title_case, trim_spaces
from marquee.operators.keys import add_surrogate_key
from marquee.plans import LENIENT, STRICT

UNKNOWN = "Unknown"
STRICT_NO_EMAIL = "N/A"
LENIENT_NO_EMAIL = "unknown@unknown.com"
OPEN_RETURN_KEY = -1
OPEN_RETURN_LABEL = "Not Yet Returned"

DATE_COLUMNS = [
    "date_key", "full_date", "day_of_week", "day_name", "day_of_month", "month_number",
    "month_name", "quarter", "year", "is_weekend",
]


def _check_profile(profile: str) -> None:
    if profile not in (STRICT, LENIENT):
        raise ValueError(f"unknown profile {profile!r}")


def _strict_status(active: Column) -> Column:
    return F.when(active == 1, F.lit("Active")).otherwise(F.lit("Inactive"))


def _lenient_status(active: Column) -> Column:
    return F.when(active == 1, F.lit("Active")).when(active == 0, F.lit("Inactive"))


# ---------------------------------------------------------------- calendar

def _calendar(dates: DataFrame) -> DataFrame:
    """Calendar rows for a one-column frame of distinct dates ``d``, plus the sentinel."""
    cols = calendar_columns(F.col("d"))
    days = dates.select(*[cols[name].alias(name) for name in DATE_COLUMNS])
    sentinel = days.sparkSession.range(1).select(
        F.lit(OPEN_RETURN_KEY).cast("int").alias("date_key"),
        F.lit(None).cast("date").alias("full_date"),
        F.lit(None).cast("int").alias("day_of_week"),
        F.lit(OPEN_RETURN_LABEL).alias("day_name"),
        F.lit(None).cast("int").alias("day_of_month"),
        F.lit(None).cast("int").alias("month_number"),
        F.lit(None).cast("string").alias("month_name"),
        F.lit(None).cast("int").alias("quarter"),
        F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("int").alias("is_weekend"),
    )
    return days.unionByName(sentinel)


def _event_dates(rentals: DataFrame, payment: DataFrame) -> DataFrame:
    return (
        rentals.select(F.to_date("rental_date").alias("d"))
        .unionByName(rentals.select(F.to_date("return_date").alias("d")))
        .unionByName(payment.select(F.to_date("payment_date").alias("d")))
    )


def dim_date_dense(rentals: DataFrame, payment: DataFrame) -> DataFrame:
    """Every day from the first to the last rental, return or payment date, plus -1."""
    bounds = _event_dates(rentals, payment).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("d")
    )
    return _calendar(days)


def dim_date_observed(rentals: DataFrame, payment: DataFrame) -> DataFrame:
    """The days on which a rental, return or payment happened, plus -1."""
    days = _event_dates(rentals, payment).where(F.col("d").isNotNull()).distinct()
    return _calendar(days)


def dim_date(rentals: DataFrame, payment: DataFrame, profile: str) -> DataFrame:
    _check_profile(profile)
    if profile == STRICT:
        return dim_date_dense(rentals, payment)
    return dim_date_observed(rentals, payment)


# ---------------------------------------------------------------- customers

def dim_customer(customers: DataFrame, city: DataFrame, profile: str) -> DataFrame:
    """Customer with flattened geography; ``customers`` are the current versions."""
    _check_profile(profile)
    c = customers.alias("c")
    g = city.select("city_id", "city", "country").alias("g")
    if profile == STRICT:
        joined = c.join(g, F.col("c.city_id") == F.col("g.city_id"), "inner")
        out = joined.select(
            F.col("c.customer_id").alias("customer_id"),
            full_name(trim_spaces("c.first_name"), trim_spaces("c.last_name")).alias("full_name"),
            F.coalesce(trim_spaces("c.email"), F.lit(STRICT_NO_EMAIL)).alias("email"),
            _strict_status(F.col("c.active")).alias("active_status"),
            trim_spaces("c.address").alias("address"),
            trim_spaces("c.address2").alias("address2"),
            trim_spaces("c.district").alias("district"),
            trim_spaces("g.city").alias("city"),
            trim_spaces("g.country").alias("country"),
            F.col("c.postal_code").alias("postal_code"),
            F.col("c.phone").alias("phone"),
            F.to_date("c.create_date").alias("customer_since"),
        )
    else:
        joined = c.join(g, F.col("c.city_id") == F.col("g.city_id"), "left")
        out = joined.select(
            F.col("c.customer_id").alias("customer_id"),
            full_name(title_case("c.first_name"), title_case("c.last_name")).alias("full_name"),
            F.coalesce(F.col("c.email"), F.lit(LENIENT_NO_EMAIL)).alias("email"),
            _lenient_status(F.col("c.active")).alias("active_status"),
            F.coalesce(F.col("c.address"), F.lit(UNKNOWN)).alias("address"),
            F.col("c.address2").alias("address2"),
            F.coalesce(F.col("c.district"), F.lit(UNKNOWN)).alias("district"),
            F.coalesce(F.col("g.city"), F.lit(UNKNOWN)).alias("city"),
            F.coalesce(F.col("g.country"), F.lit(UNKNOWN)).alias("country"),
            F.col("c.postal_code").alias("postal_code"),
            F.col("c.phone").alias("phone"),
            F.to_date("c.create_date").alias("customer_since"),
        )
    return add_surrogate_key(out, "customer_key", ["customer_id"])


# ---------------------------------------------------------------- films

def dim_film(film: DataFrame, profile: str) -> DataFrame:
    """Film with its spoken and original language embedded."""
    _check_profile(profile)
    common = [
        F.col("release_year"),
        F.col("rental_rate").cast("decimal(12,2)").alias("rental_rate"),
        F.col("rental_duration").alias("rental_duration_days"),
        F.col("length").alias("length_minutes"),
        F.col("replacement_cost").cast("decimal(12,2)").alias("replacement_cost"),
    ]
    if profile == STRICT:
        out = film.select(
            "film_id",
            trim_spaces("title").alias("title"),
            F.col("description"),
            common[0],
            trim_spaces("language").alias("language"),
            trim_spaces("original_language").alias("original_language"),
            *common[1:],
            F.col("rating"),
            F.col("special_features"),
        )
    else:
        out = film.select(
            "film_id",
            title_case("title").alias("title"),
            F.coalesce(F.col("description"), F.lit("")).alias("description"),
            common[0],
            F.coalesce(F.col("language"), F.lit(UNKNOWN)).alias("language"),
            F.col("original_language"),
            *common[1:],
            F.coalesce(F.col("rating"), F.lit("Unrated")).alias("rating"),
            F.coalesce(F.col("special_features"), F.lit("")).alias("special_features"),
        )
    return add_surrogate_key(out, "film_key", ["film_id"])


def dim_category(category: DataFrame) -> DataFrame:
    """Film genres; the same under both profiles."""
    out = category.select("category_id", trim_spaces("name").alias("category_name"))
    return add_surrogate_key(out, "category_key", ["category_id"])


def dim_actor(actor: DataFrame, profile: str) -> DataFrame:
    """Actors with a proper-cased full name; namesakes stay separate rows."""
    _check_profile(profile)
    if profile == STRICT:
        name = full_name(capitalize(trim_spaces("first_name")), capitalize(trim_spaces("last_name")))
    else:
        name = full_name(title_case("first_name"), title_case("last_name"))
    out = actor.select("actor_id", name.alias("full_name"))
    return add_surrogate_key(out, "actor_key", ["actor_id"])


# ---------------------------------------------------------------- stores and staff

def dim_store(store: DataFrame, staff: DataFrame, city: DataFrame, profile: str) -> DataFrame:
    """Store with its manager's name and flattened geography."""
    _check_profile(profile)
    s = store.alias("s")
    m = staff.select("staff_id", "first_name", "last_name").alias("m")
    g = city.select("city_id", "city", "country").alias("g")
    how = "inner" if profile == STRICT else "left"
    joined = s.join(m, F.col("s.manager_staff_id") == F.col("m.staff_id"), how).join(
        g, F.col("s.city_id") == F.col("g.city_id"), how
    )
    if profile == STRICT:
        out = joined.select(
            F.col("s.store_id").alias("store_id"),
            full_name(trim_spaces("m.first_name"), trim_spaces("m.last_name")).alias("manager_full_name"),
            trim_spaces("s.address").alias("address"),
            trim_spaces("s.address2").alias("address2"),
            trim_spaces("s.district").alias("district"),
            trim_spaces("g.city").alias("city"),
            trim_spaces("g.country").alias("country"),
            F.col("s.postal_code").alias("postal_code"),
            F.col("s.phone").alias("phone"),
        )
    else:
        out = joined.select(
            F.col("s.store_id").alias("store_id"),
            full_name(title_case("m.first_name"), title_case("m.last_name")).alias("manager_full_name"),
            F.col("s.address").alias("address"),
            F.col("s.address2").alias("address2"),
            F.col("s.district").alias("district"),
            F.coalesce(F.col("g.city"), F.lit(UNKNOWN)).alias("city"),
            F.coalesce(F.col("g.country"), F.lit(UNKNOWN)).alias("country"),
            F.col("s.postal_code").alias("postal_code"),
            F.col("s.phone").alias("phone"),
        )
    return add_surrogate_key(out, "store_key", ["store_id"])


def dim_staff(staff: DataFrame, profile: str) -> DataFrame:
    """Employees with full name, email default, status label and home store id."""
    _check_profile(profile)
    if profile == STRICT:
        out = staff.select(
            "staff_id",
            full_name(trim_spaces("first_name"), trim_spaces("last_name")).alias("full_name"),
            F.coalesce(trim_spaces("email"), F.lit(STRICT_NO_EMAIL)).alias("email"),
            _strict_status(F.col("active")).alias("active_status"),
            "store_id",
        )
    else:
        out = staff.select(
            "staff_id",
            full_name(title_case("first_name"), title_case("last_name")).alias("full_name"),
            F.coalesce(F.col("email"), F.lit(LENIENT_NO_EMAIL)).alias("email"),
            _lenient_status(F.col("active")).alias("active_status"),
            "store_id",
        )
    return add_surrogate_key(out, "staff_key", ["staff_id"])


# ---------------------------------------------------------------- bridges

def bridge(
    pairs: DataFrame, left: DataFrame, left_id: str, left_key: str,
    right: DataFrame, right_id: str, right_key: str,
) -> DataFrame:
    """Re-key (left_id, right_id) pairs to surrogate keys; unknown ids drop out.

    Repeated pairs count once.  The pairs are reduced to distinct ids before
    the two lookups, so repeats never reach the joins.
    """
    ids = pairs.select(left_id, right_id).distinct()
    return (
        ids.join(left.select(left_id, left_key), left_id, "inner")
        .join(right.select(right_id, right_key), right_id, "inner")
        .select(left_key, right_key)
    )


def bridge_film_category(film_category: DataFrame, films: DataFrame, categories: DataFrame) -> DataFrame:
    return bridge(film_category, films, "film_id", "film_key", categories, "category_id", "category_key")


def bridge_film_actor(film_actor: DataFrame, films: DataFrame, actors: DataFrame) -> DataFrame:
    return bridge(film_actor, films, "film_id", "film_key", actors, "actor_id", "actor_key")
