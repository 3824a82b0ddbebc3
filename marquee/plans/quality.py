"""Data-quality rules: ten on the source before loading, five on the warehouse after.

Each rule returns its violating records (an empty result means clean) with
a ``rule_id`` and a fixed ``issue`` text.  Rules report; they never remove
anything from the source.  Lookups of unknown parents are anti joins or
outer joins to distinct id projections; NULL child keys count as unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.calendar import calendar_days
from marquee.plans.current import current_customers, current_rentals, distinct_payments

Sources = dict[str, DataFrame]
VALID_RATINGS = ["G", "PG", "PG-13", "R", "NC-17"]

# Fixed issue texts of the source rules, by rule id.
SOURCE_ISSUES = {
    "DQ-01": "NULL rental_date found",
    "DQ-02": "return_date is before rental_date",
    "DQ-03": "Payment amount is zero or negative",
    "DQ-04": "Rental references non-existent inventory_id",
    "DQ-05": "Payment references non-existent customer or staff",
    "DQ-06": "Rental cannot resolve to a film or store via inventory",
    "DQ-07": "Duplicate email found among active customers",
    "DQ-08": "Film rental_rate is zero or negative",
    "DQ-09": "Film has invalid rating value",
    "DQ-10": "rental_duration_days is negative",
}
RENTAL_COUNT_CHECK = "Record count check: fact_rental vs source rental"
REVENUE_CHECK = "Payment total reconciliation"
ORPHAN_RULES = [
    ("DQ-13a", "customer_key", "dim_customer"),
    ("DQ-13b", "film_key", "dim_film"),
    ("DQ-13c", "store_key", "dim_store"),
    ("DQ-13d", "staff_key", "dim_staff"),
]


def _tag(rule_id: str, issue: str | None = None) -> list[Column]:
    return [F.lit(rule_id).alias("rule_id"), F.lit(issue or SOURCE_ISSUES[rule_id]).alias("issue")]


def _ids(df: DataFrame, column: str, marker: str) -> DataFrame:
    """Distinct non-NULL ids of ``column`` with a TRUE marker, for outer-join lookups."""
    return df.select(column).where(F.col(column).isNotNull()).distinct().withColumn(marker, F.lit(True))


# ---------------------------------------------------------------- source rules

def rental_date_missing(rentals: DataFrame) -> DataFrame:
    """DQ-01: current rentals without a rental date."""
    return rentals.where(F.col("rental_date").isNull()).select(*_tag("DQ-01"), "rental_id", "rental_date")


def return_before_rental(rentals: DataFrame) -> DataFrame:
    """DQ-02: returned strictly before rented; equal times pass."""
    return rentals.where(F.col("return_date") < F.col("rental_date")).select(
        *_tag("DQ-02"), "rental_id", "rental_date", "return_date",
        calendar_days(F.col("return_date"), F.col("rental_date")).alias("days_difference"),
    )


def nonpositive_payment(payments: DataFrame) -> DataFrame:
    """DQ-03: payments (each id once) with an amount of zero or less.

    Copies are dropped among the violations, not among all payments.
    """
    return distinct_payments(payments.where(F.col("amount") <= 0)).select(
        *_tag("DQ-03"), "payment_id", "customer_id",
        F.col("amount").cast("decimal(12,2)").alias("amount"), "payment_date",
    )


def unknown_inventory(rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """DQ-04: rentals whose copy is NULL or does not exist."""
    return rentals.join(inventory.select("inventory_id"), "inventory_id", "left_anti").select(
        *_tag("DQ-04"), "rental_id", "inventory_id"
    )


def unknown_payer_or_staff(payments: DataFrame, renter: DataFrame, staff: DataFrame) -> DataFrame:
    """DQ-05: payments (each id once) naming a customer in no renter row or an unknown staff member.

    Copies are dropped among the violations, not among all payments.
    """
    joined = payments.join(_ids(renter, "customer_id", "_known_customer"), "customer_id", "left").join(
        _ids(staff, "staff_id", "_known_staff"), "staff_id", "left"
    )
    unknown = joined.where(F.col("_known_customer").isNull() | F.col("_known_staff").isNull())
    return distinct_payments(unknown).select(
        *_tag("DQ-05"), "payment_id", "customer_id", "staff_id"
    )


def unreachable_film_or_store(
    rentals: DataFrame, inventory: DataFrame, film: DataFrame, store: DataFrame
) -> DataFrame:
    """DQ-06: rentals whose copy, the copy's film or the copy's store is missing."""
    copies = inventory.select("inventory_id", "film_id", "store_id", F.lit(True).alias("_copy"))
    joined = (
        rentals.select("rental_id", "inventory_id")
        .join(copies, "inventory_id", "left")
        .join(_ids(film, "film_id", "_film"), "film_id", "left")
        .join(_ids(store, "store_id", "_store"), "store_id", "left")
    )
    bad = F.col("_copy").isNull() | F.col("_film").isNull() | F.col("_store").isNull()
    return joined.where(bad).select(*_tag("DQ-06"), "rental_id", "inventory_id", "film_id", "store_id")


def _collated(c: str, collation: str | None) -> Column:
    return F.collate(F.col(c), collation) if collation else F.col(c)


def shared_active_email(customers: DataFrame, collation: str | None = None) -> DataFrame:
    """DQ-07: emails held by two or more active customers.

    Compared exactly by default; ``collation`` (for example
    ``'UNICODE_CI_AI'``) compares ignoring case and accents instead.
    """
    return (
        customers.where((F.col("active") == 1) & F.col("email").isNotNull())
        .groupBy(_collated("email", collation).alias("email"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
        .select(*_tag("DQ-07"), "email", "occurrences")
    )


def nonpositive_rental_rate(film: DataFrame) -> DataFrame:
    """DQ-08: films whose rental rate is zero or less."""
    return film.where(F.col("rental_rate") <= 0).select(
        *_tag("DQ-08"), "film_id", "title", F.col("rental_rate").cast("decimal(12,2)").alias("rental_rate")
    )


def invalid_rating(film: DataFrame, collation: str | None = None) -> DataFrame:
    """DQ-09: films whose rating is NULL or not one of the five ratings.

    Compared exactly by default; ``collation`` relaxes the comparison.
    """
    bad = F.col("rating").isNull() | ~_collated("rating", collation).isin(*VALID_RATINGS)
    return film.where(bad).select(*_tag("DQ-09"), "film_id", "title", "rating")


def negative_duration(rentals: DataFrame) -> DataFrame:
    """DQ-10: negative calendar-day duration; same-day inversions are not reported."""
    days = calendar_days(F.col("return_date"), F.col("rental_date"))
    return rentals.where(days < 0).select(
        *_tag("DQ-10"), "rental_id", "rental_date", "return_date", days.alias("rental_duration_days")
    )


# Tables that each source rule reads, and the rule itself on current rentals and the rest.
SOURCE_RULES = {
    "DQ-01": (("rental",), lambda t: rental_date_missing(t["rental"])),
    "DQ-02": (("rental",), lambda t: return_before_rental(t["rental"])),
    "DQ-03": (("payment",), lambda t: nonpositive_payment(t["payment"])),
    "DQ-04": (("rental", "inventory"), lambda t: unknown_inventory(t["rental"], t["inventory"])),
    "DQ-05": (("payment", "renter", "staff"), lambda t: unknown_payer_or_staff(t["payment"], t["renter"], t["staff"])),
    "DQ-06": (
        ("rental", "inventory", "film", "store"),
        lambda t: unreachable_film_or_store(t["rental"], t["inventory"], t["film"], t["store"]),
    ),
    "DQ-07": (("renter",), lambda t: shared_active_email(current_customers(t["renter"]))),
    "DQ-08": (("film",), lambda t: nonpositive_rental_rate(t["film"])),
    "DQ-09": (("film",), lambda t: invalid_rating(t["film"])),
    "DQ-10": (("rental",), lambda t: negative_duration(t["rental"])),
}
SOURCE_RULE_TABLES = tuple(dict.fromkeys(name for names, _ in SOURCE_RULES.values() for name in names))


def source_rule_results(src: Sources, rentals: DataFrame | None = None) -> dict[str, DataFrame]:
    """The source rules whose tables ``src`` holds, by rule id.

    ``rentals`` may carry already computed (for example stored) current
    rentals, which five of the rules share.
    """
    tables = dict(src)
    if rentals is not None or "rental" in src:
        tables["rental"] = rentals if rentals is not None else current_rentals(src["rental"])
    return {rule: check(tables) for rule, (names, check) in SOURCE_RULES.items() if all(n in tables for n in names)}


_RECORD_ID = {
    "DQ-01": "rental_id", "DQ-02": "rental_id", "DQ-03": "payment_id", "DQ-04": "rental_id",
    "DQ-05": "payment_id", "DQ-06": "rental_id", "DQ-07": None, "DQ-08": "film_id",
    "DQ-09": "film_id", "DQ-10": "rental_id",
}


def _detail(df: DataFrame, skip: set[str]) -> Column:
    parts = [
        F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("NULL")))
        for c in df.columns if c not in skip
    ]
    return F.concat_ws("; ", *parts)


def source_quality_gate(src: Sources, rentals: DataFrame | None = None) -> DataFrame:
    """Every violating record of the ten source rules in one frame.

    Columns: rule_id, issue, record_id (the violating rental, payment or film
    id; NULL for shared emails) and detail, the rule's other columns as
    ``name=value`` pairs.
    """
    parts = []
    for rule_id, df in source_rule_results(src, rentals).items():
        id_col = _RECORD_ID[rule_id]
        record = F.col(id_col).cast("long") if id_col else F.lit(None).cast("long")
        skip = {"rule_id", "issue"} | ({id_col} if id_col else set())
        parts.append(df.select("rule_id", "issue", record.alias("record_id"), _detail(df, skip).alias("detail")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- warehouse rules

def rental_count_gap(rentals: DataFrame, fact_rental: DataFrame) -> DataFrame:
    """DQ-11: current source rentals minus rental-fact rows, always one row."""
    oltp = rentals.agg(F.count_distinct("rental_id").alias("oltp_count"))
    dw = fact_rental.agg(F.count(F.lit(1)).alias("dw_count"))
    return oltp.crossJoin(dw).select(
        F.lit("DQ-11").alias("rule_id"), F.lit(RENTAL_COUNT_CHECK).alias("check_name"),
        "oltp_count", "dw_count", (F.col("oltp_count") - F.col("dw_count")).alias("difference"),
    )


def revenue_gap(payments: DataFrame, fact_payment: DataFrame) -> DataFrame:
    """DQ-12: source payment total (each id once) minus payment-fact total, always one row."""
    oltp = payments.agg(F.sum("amount").cast("decimal(22,2)").alias("oltp_total"))
    dw = fact_payment.agg(F.sum("payment_amount").cast("decimal(22,2)").alias("dw_total"))
    return oltp.crossJoin(dw).select(
        F.lit("DQ-12").alias("rule_id"), F.lit(REVENUE_CHECK).alias("check_name"),
        "oltp_total", "dw_total",
        (F.col("oltp_total") - F.col("dw_total")).cast("decimal(23,2)").alias("difference"),
    )


def fact_rental_orphans(wh: dict[str, DataFrame]) -> DataFrame:
    """DQ-13a-d: rental-fact rows whose customer, film, store or staff key has no dimension row."""
    fr = wh["fact_rental"]
    parts = []
    for rule_id, key, dim in ORPHAN_RULES:
        orphans = fr.select("rental_id", key).join(wh[dim].select(key), key, "left_anti")
        parts.append(orphans.select(
            F.lit(rule_id).alias("rule_id"), F.lit(f"Orphan {key} in fact_rental").alias("issue"),
            "rental_id", F.col(key).cast("long").alias("key_value"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invalid_active_status(dim_customer: DataFrame, dim_staff: DataFrame, collation: str | None = None) -> DataFrame:
    """DQ-14a/b: status labels other than Active or Inactive; NULL is not reported.

    Compared exactly by default; ``collation`` relaxes the comparison.
    """
    def bad(df: DataFrame, rule_id: str, table: str, key: str) -> DataFrame:
        status = _collated("active_status", collation)
        return df.where(status.isNotNull() & ~status.isin("Active", "Inactive")).select(
            F.lit(rule_id).alias("rule_id"), F.lit(f"Invalid active_status in {table}").alias("issue"),
            F.col(key).alias("key"), "full_name", F.col("active_status"),
        )
    return bad(dim_customer, "DQ-14a", "dim_customer", "customer_key").unionByName(
        bad(dim_staff, "DQ-14b", "dim_staff", "staff_key")
    )


def negative_overdue(fact_rental: DataFrame) -> DataFrame:
    """DQ-15: rental-fact rows with negative days overdue."""
    return fact_rental.where(F.col("days_overdue") < 0).select(
        F.lit("DQ-15").alias("rule_id"), F.lit("days_overdue is negative in fact_rental").alias("issue"),
        "rental_id", "rental_duration_days", "expected_duration_days", "days_overdue",
    )


def warehouse_quality_audit(
    src: Sources, strict: dict[str, DataFrame], lenient_customer: DataFrame, lenient_staff: DataFrame
) -> DataFrame:
    """The five post-load rules in one frame: rule_id, check_or_issue, record_id, difference."""
    rentals = current_rentals(src["rental"])
    payments = distinct_payments(src["payment"])
    none_long = F.lit(None).cast("long")
    none_dec = F.lit(None).cast("decimal(20,2)")
    parts = [
        rental_count_gap(rentals, strict["fact_rental"]).select(
            "rule_id", F.col("check_name").alias("check_or_issue"), none_long.alias("record_id"),
            F.col("difference").cast("decimal(20,2)").alias("difference"),
        ),
        revenue_gap(payments, strict["fact_payment"]).select(
            "rule_id", F.col("check_name").alias("check_or_issue"), none_long.alias("record_id"),
            F.col("difference").cast("decimal(20,2)").alias("difference"),
        ),
        fact_rental_orphans(strict).select(
            "rule_id", F.col("issue").alias("check_or_issue"), F.col("rental_id").alias("record_id"),
            none_dec.alias("difference"),
        ),
        invalid_active_status(lenient_customer, lenient_staff).select(
            "rule_id", F.col("issue").alias("check_or_issue"), F.col("key").alias("record_id"),
            none_dec.alias("difference"),
        ),
        negative_overdue(strict["fact_rental"]).select(
            "rule_id", F.col("issue").alias("check_or_issue"), F.col("rental_id").alias("record_id"),
            none_dec.alias("difference"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
