"""Column contracts and declared constraints of the warehouse tables.

A contract lists, per table, the columns it checks: whether each must be
non-NULL, must be unique, and which value check it must pass.  Validation
runs one aggregate per table (NULL counts, distinct counts, check failures)
and unpivots it into one report row per column.  The constraint audit
returns one row per violating record and rule: primary and natural keys,
foreign keys, NOT NULL columns and the count-of-one defaults.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.concurrent import run_all

Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class ColumnRule:
    column: str
    required: bool = True
    unique: bool = False
    check: Callable[[Column], Column] | None = None


def _status_ok(c: Column) -> Column:
    return c.isin("Active", "Inactive")


def _positive(c: Column) -> Column:
    return c > 0


def _binary(c: Column) -> Column:
    return c.isin(0, 1)


def _one(c: Column) -> Column:
    return c == 1


def _non_negative(c: Column) -> Column:
    return c >= 0


def _key(c: str) -> ColumnRule:
    return ColumnRule(c, required=True, unique=True)


# The contract of each warehouse table.  rating, is_late_return, film_key and
# the payment's rental_id may be NULL.
CONTRACTS: dict[str, list[ColumnRule]] = {
    "dim_date": [_key("date_key"), ColumnRule("day_name")],
    "dim_customer": [
        _key("customer_key"), _key("customer_id"), ColumnRule("full_name"), ColumnRule("email"),
        ColumnRule("active_status", check=_status_ok), ColumnRule("city"), ColumnRule("country"),
        ColumnRule("customer_since"),
    ],
    "dim_film": [
        _key("film_key"), _key("film_id"), ColumnRule("title"), ColumnRule("language"),
        ColumnRule("rating", required=False),
        ColumnRule("rental_duration_days", check=_positive),
        ColumnRule("rental_rate", check=_positive),
        ColumnRule("replacement_cost", check=_positive),
    ],
    "dim_category": [_key("category_key"), _key("category_id"), _key("category_name")],
    "dim_actor": [_key("actor_key"), _key("actor_id"), ColumnRule("full_name")],
    "dim_store": [
        _key("store_key"), _key("store_id"), ColumnRule("manager_full_name"), ColumnRule("city"),
        ColumnRule("country"),
    ],
    "dim_staff": [
        _key("staff_key"), _key("staff_id"), ColumnRule("full_name"), ColumnRule("email"),
        ColumnRule("active_status", check=_status_ok), ColumnRule("store_id"),
    ],
    "fact_rental": [
        _key("rental_id"), ColumnRule("date_key_rental"), ColumnRule("date_key_return"),
        ColumnRule("customer_key"), ColumnRule("film_key"), ColumnRule("store_key"),
        ColumnRule("staff_key"), ColumnRule("is_late_return", required=False),
        ColumnRule("is_returned", check=_binary), ColumnRule("rental_count", check=_one),
    ],
    "fact_payment": [
        _key("payment_id"), ColumnRule("date_key"), ColumnRule("customer_key"),
        ColumnRule("staff_key"), ColumnRule("store_key"), ColumnRule("rental_id", required=False),
        ColumnRule("film_key", required=False),
        ColumnRule("payment_amount", check=_non_negative), ColumnRule("payment_count", check=_one),
    ],
}
CONTRACT_TABLES = tuple(CONTRACTS)

# Bridges are checked on their key pair only.
BRIDGE_KEYS = {
    "bridge_film_category": ("film_key", "category_key"),
    "bridge_film_actor": ("film_key", "actor_key"),
}


def coerce(df: DataFrame, schema) -> tuple[DataFrame, DataFrame]:
    """Cast columns to the types of ``schema`` before checking them.

    Values that cannot be cast become NULL instead of failing the job.
    Returns the cast frame and a one-row frame counting, per column, the
    values the cast turned into NULL.
    """
    casts = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields if f.name in df.columns}
    cast = df.withColumns(casts)
    lost = df.agg(*[
        F.count_if(F.col(name).isNotNull() & expr.isNull()).alias(name) for name, expr in casts.items()
    ])
    return cast, lost


def validation_report(df: DataFrame, table: str, rules: list[ColumnRule]) -> DataFrame:
    """One row per contract column: has_nulls, is_unique and PASS or FAIL.

    ``is_unique`` treats NULL as a value (two NULLs repeat).  A column FAILs
    when it is required and has NULLs, is a key and repeats, or has a
    non-NULL value failing its check.  One aggregation over the table counts
    all of this but repeats; its estimate of distinct values rules out most
    columns as unique, and only the others are grouped by value.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, r in enumerate(rules):
        c = F.col(r.column)
        aggs.append(F.count_if(c.isNull()).alias(f"nulls{i}"))
        aggs.append(F.approx_count_distinct(c, 0.02).alias(f"values{i}"))
        aggs.append((F.count_if(c.isNotNull() & ~r.check(c)) if r.check else F.lit(0)).alias(f"bad{i}"))
    stats = df.agg(*aggs).first()
    rows = []
    for i, r in enumerate(rules):
        nulls = stats[f"nulls{i}"]
        # Ten standard errors below the number of rows, a column surely has repeated values.
        unique = nulls < 2 and stats[f"values{i}"] >= 0.8 * (stats["rows"] - nulls)
        if unique:
            unique = df.groupBy(r.column).count().where("count > 1").isEmpty()
        failed = stats[f"bad{i}"] > 0 or (r.required and nulls > 0) or (r.unique and not unique)
        rows.append((table, r.column, nulls > 0, unique, "FAIL" if failed else "PASS"))
    return df.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, has_nulls boolean, is_unique boolean, status string"
    )


def bridge_validation_report(df: DataFrame, table: str) -> DataFrame:
    """Bridge check: the key pair is unique and neither key is NULL."""
    a, b = BRIDGE_KEYS[table]
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col(a).isNull() | F.col(b).isNull()).alias("_n"),
        F.count_distinct(F.struct(a, b)).alias("_d"),
    )
    has_nulls = F.col("_n") > 0
    is_unique = F.col("_d") == F.col("_rows")
    return stats.select(
        F.lit(table).alias("table_name"), F.lit(f"{a}, {b}").alias("column_name"),
        has_nulls.alias("has_nulls"), is_unique.alias("is_unique"),
        F.when(has_nulls | ~is_unique, F.lit("FAIL")).otherwise(F.lit("PASS")).alias("status"),
    )


def table_validation(df: DataFrame, table: str) -> DataFrame:
    if table in BRIDGE_KEYS:
        return bridge_validation_report(df, table)
    return validation_report(df, table, CONTRACTS[table])


class ContractViolation(ValueError):
    """A table breaks its column contract; the message lists every failing column."""


# Declared type of each contract column, as Spark simple type names.
CONTRACT_TYPES = {
    "date_key": "int", "day_name": "string", "customer_key": "bigint", "customer_id": "bigint",
    "full_name": "string", "email": "string", "active_status": "string", "city": "string",
    "country": "string", "customer_since": "date", "film_key": "bigint", "film_id": "bigint",
    "title": "string", "language": "string", "rating": "string", "rental_duration_days": "int",
    "rental_rate": "decimal(12,2)", "replacement_cost": "decimal(12,2)", "category_key": "bigint",
    "category_id": "bigint", "category_name": "string", "actor_key": "bigint", "actor_id": "bigint",
    "store_key": "bigint", "store_id": "bigint", "manager_full_name": "string", "staff_key": "bigint",
    "staff_id": "bigint", "rental_id": "bigint", "date_key_rental": "int", "date_key_return": "int",
    "is_late_return": "int", "is_returned": "int", "rental_count": "int", "payment_id": "bigint",
    "payment_amount": "decimal(12,2)", "payment_count": "int",
}


def enforce_contract(df: DataFrame, table: str) -> DataFrame:
    """Check ``df`` against its contract and raise listing every failure; returns the report.

    Contract columns must exist with their declared type (extra columns
    pass); then the per-column checks run in one aggregation.  The report
    is built in full before anything is raised, so every failing column is
    named at once.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = []
    for rule in CONTRACTS[table]:
        declared = CONTRACT_TYPES[rule.column]
        if rule.column not in types:
            problems.append(f"{rule.column}: missing")
        elif types[rule.column] != declared:
            problems.append(f"{rule.column}: {types[rule.column]}, declared {declared}")
    if problems:
        raise ContractViolation(f"{table}: " + "; ".join(problems))
    report = validation_report(df, table, CONTRACTS[table])
    failed = [r.column_name for r in report.where(F.col("status") == "FAIL").collect()]
    if failed:
        raise ContractViolation(f"{table}: checks failed for " + ", ".join(failed))
    return report


def contract_validation(wh: Tables) -> DataFrame:
    """Validation rows of the nine contracted tables (dimensions and facts)."""
    reports = run_all([(t, lambda t=t: validation_report(wh[t], t, CONTRACTS[t])) for t in CONTRACT_TABLES])
    parts = list(reports.values())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- declared constraints

def _row_violations(df: DataFrame, table: str, checks: list[tuple[str, str, Column, Column]]) -> DataFrame:
    """Row-level rules of one table in a single scan.

    ``checks`` holds (constraint, column label, failed predicate, bad value);
    each row yields one output row per rule it fails.
    """
    hits = F.array(*[
        F.when(failed, F.struct(
            F.lit(name).alias("constraint_name"), F.lit(label).alias("column_name"),
            value.cast("string").alias("bad_value"),
        ))
        for name, label, failed, value in checks
    ])
    return df.select(F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("_v")).select(
        F.lit(table).alias("table_name"), "_v.constraint_name", "_v.column_name", "_v.bad_value"
    )


_PRIMARY = {
    "dim_date": ["date_key"], "dim_customer": ["customer_key"], "dim_film": ["film_key"],
    "dim_category": ["category_key"], "dim_actor": ["actor_key"], "dim_store": ["store_key"],
    "dim_staff": ["staff_key"], "bridge_film_category": ["film_key", "category_key"],
    "bridge_film_actor": ["film_key", "actor_key"], "fact_rental": ["rental_id"],
    "fact_payment": ["payment_id"],
}
_NATURAL = {
    "dim_customer": "customer_id", "dim_film": "film_id", "dim_category": "category_id",
    "dim_actor": "actor_id", "dim_store": "store_id", "dim_staff": "staff_id",
}
# (table, column, parent table, parent column, constraint name, nullable)
_FOREIGN = [
    ("bridge_film_category", "film_key", "dim_film", "film_key", "fk_bridge_film_category_film", False),
    ("bridge_film_category", "category_key", "dim_category", "category_key", "fk_bridge_film_category_category", False),
    ("bridge_film_actor", "film_key", "dim_film", "film_key", "fk_bridge_film_actor_film", False),
    ("bridge_film_actor", "actor_key", "dim_actor", "actor_key", "fk_bridge_film_actor_actor", False),
    ("fact_rental", "date_key_rental", "dim_date", "date_key", "fk_fact_rental_date_rental", False),
    ("fact_rental", "date_key_return", "dim_date", "date_key", "fk_fact_rental_date_return", False),
    ("fact_rental", "customer_key", "dim_customer", "customer_key", "fk_fact_rental_customer", False),
    ("fact_rental", "film_key", "dim_film", "film_key", "fk_fact_rental_film", False),
    ("fact_rental", "store_key", "dim_store", "store_key", "fk_fact_rental_store", False),
    ("fact_rental", "staff_key", "dim_staff", "staff_key", "fk_fact_rental_staff", False),
    ("fact_payment", "date_key", "dim_date", "date_key", "fk_fact_payment_date", False),
    ("fact_payment", "customer_key", "dim_customer", "customer_key", "fk_fact_payment_customer", False),
    ("fact_payment", "staff_key", "dim_staff", "staff_key", "fk_fact_payment_staff", False),
    ("fact_payment", "store_key", "dim_store", "store_key", "fk_fact_payment_store", False),
    ("fact_payment", "film_key", "dim_film", "film_key", "fk_fact_payment_film", True),
]
# NOT NULL columns beyond the keys: the required columns of the contracts.
_COUNT_COLUMNS = {"fact_rental": "rental_count", "fact_payment": "payment_count"}


def _each(found: DataFrame, block: int = 10_000) -> DataFrame:
    """One row for each record, from rows with their number ``n``; a key of many records is spread over tasks."""
    blocks = found.withColumn("block", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / block))))
    size = F.least(F.lit(block), F.col("n") - F.col("block") * block).cast("int")
    once = F.explode(F.array_repeat(F.lit(1), size)).alias("once")
    spread = blocks.repartition("constraint_name", "bad_value", "block")
    return spread.select("table_name", "constraint_name", "column_name", "bad_value", once).drop("once")


def _repeated_keys(wh: Tables) -> list[DataFrame]:
    """Primary and natural keys that repeat, with the number ``n`` of their records."""
    parts = []
    for table, pk in _PRIMARY.items():
        keys = [(f"pk_{table}", pk)]
        if table in _NATURAL:
            keys.append((f"uq_{table}_{_NATURAL[table]}", [_NATURAL[table]]))
        for constraint, cols in keys:
            repeated = wh[table].dropna(subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            parts.append(repeated.select(
                F.lit(table).alias("table_name"), F.lit(constraint).alias("constraint_name"),
                F.lit(", ".join(cols)).alias("column_name"),
                F.concat_ws(", ", *[F.col(c).cast("string") for c in cols]).alias("bad_value"), "n",
            ))
    return parts


def _missing_parents(wh: Tables) -> list[DataFrame]:
    """Foreign keys without a parent and their number of records, counted before they meet the parent's keys.

    A NULL in a required foreign key counts as missing.
    """
    parts = []
    for table, col, parent, parent_col, name, nullable in _FOREIGN:
        keys = wh[table].groupBy(F.col(col).cast("long").alias("key")).agg(F.count(F.lit(1)).alias("n"))
        if nullable:
            keys = keys.where("key is not null")
        missing = keys.join(wh[parent].select(F.col(parent_col).cast("long").alias("key")), "key", "left_anti")
        parts.append(missing.select(
            F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), F.lit(col).alias("column_name"),
            F.col("key").cast("string").alias("bad_value"), "n",
        ))
    return parts


def constraint_audit(wh: Tables) -> DataFrame:
    """Every violation of the warehouse's declared constraints, one row per record and rule.

    Per table, NULL keys, NOT NULL columns and count defaults are checked in
    one scan; repeated keys take a grouped count on the key columns, and
    foreign keys an anti join of their distinct values.
    """
    parts: list[DataFrame] = []
    for table, pk in _PRIMARY.items():
        checks: list[tuple[str, str, Column, Column]] = []
        any_null = F.lit(False)
        for c in pk:
            any_null = any_null | F.col(c).isNull()
        checks.append((f"pk_{table}", ", ".join(pk), any_null, F.lit(None)))
        natural = _NATURAL.get(table)
        if natural:
            checks.append((f"uq_{table}_{natural}", natural, F.col(natural).isNull(), F.lit(None)))
        for r in CONTRACTS.get(table, []):
            if r.required and r.column not in pk and r.column != natural:
                checks.append((f"nn_{table}_{r.column}", r.column, F.col(r.column).isNull(), F.lit(None)))
        count_col = _COUNT_COLUMNS.get(table)
        if count_col:
            bad = ~F.coalesce(F.col(count_col) == 1, F.lit(False))
            checks.append((f"ck_{table}_{count_col}", count_col, bad, F.col(count_col)))
        parts.append(_row_violations(wh[table], table, checks))
    parts.append(_each(reduce(DataFrame.union, _repeated_keys(wh) + _missing_parents(wh))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- column limits

# Greatest number of characters of each text column, wherever it stands.
TEXT_LIMITS = {
    "title": 128, "special_features": 100, "full_name": 91, "manager_full_name": 91, "email": 50, "address": 50,
    "address2": 50, "city": 50, "country": 50, "category_name": 25, "district": 20, "phone": 20, "language": 20,
    "original_language": 20, "active_status": 10, "postal_code": 10, "rating": 10, "day_name": 10, "month_name": 10,
}
# Columns that may be NULL: in every table, and in single ones.
NULLABLE = {
    "address2", "postal_code", "description", "release_year", "original_language", "length_minutes", "rating",
    "special_features",
}
NULLABLE_IN = {
    "fact_rental": {"rental_duration_days", "days_overdue", "is_late_return"},
    "fact_payment": {"film_key", "rental_id"},
}


def column_limits(wh: Tables) -> DataFrame:
    """Every value that is too long for its column, or missing where the column is NOT NULL.

    One scan per table. ``record_id`` is the record's own id: the day's key, the source id of a dimension's
    row, or the rental or payment.
    """
    parts = []
    for table in CONTRACT_TABLES:
        df = wh[table]
        record = _NATURAL.get(table, _PRIMARY[table][0])
        optional = set(df.columns) - {"date_key"} if table == "dim_date" else NULLABLE | NULLABLE_IN.get(table, set())
        checks = []
        for c in df.columns:
            if c in TEXT_LIMITS:
                size = F.char_length(c)
                checks.append((c, "too_long", size > TEXT_LIMITS[c], size))
            if c not in optional:
                checks.append((c, "missing", F.col(c).isNull(), F.lit(None).cast("int")))
        hits = F.array(*[
            F.when(broken, F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), size.alias("actual_length")))
            for c, rule, broken, size in checks
        ])
        found = df.select(F.col(record).cast("long").alias("record_id"), F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("hit"))
        parts.append(found.select(F.lit(table).alias("table_name"), "record_id", "hit.column_name", "hit.rule", "hit.actual_length"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
