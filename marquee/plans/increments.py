"""Keeping a stored strict warehouse current from new source rows only.

The newest version of every source row is kept beside the warehouse, in
ranges of its id, with one mark per source table.  A load reads rows beyond
the marks, merges them into the ranges they touch, builds the dimensions anew
from those stored rows, and then asks which facts can have changed: those of
new rentals and payments, and those that refer to a copy, film, store, staff
member or customer that came, went, changed what facts take from it or got
another surrogate key.  Only the ranges that hold such facts are computed
again and compared with what was stored.

Everything a load wrote, its marks and its report switch with one manifest
entry.  A load that stops before has no effect, and its rows are read again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.concurrent import run_all
from marquee.operators.dedup import latest_by_key
from marquee.plans import STRICT
from marquee.plans.current import current_customers, current_rentals, distinct_payments
from marquee.plans.dimensions import (
    bridge_film_actor, bridge_film_category, dim_actor, dim_category, dim_customer, dim_date, dim_film, dim_staff, dim_store,
)
from marquee.plans.facts import fact_payment, fact_rental
from marquee.plans.outputs import OutputStore
from marquee.plans.warehouse import BRIDGES, DIMENSIONS, WAREHOUSE_TABLES
from marquee.sources.schemas import SOURCE_SCHEMAS

REPORT = "table_name string, rows_before long, inserted long, updated long, deleted long, rows_after long"
MARKS = "source_table string, high_water timestamp_ntz"

Tables = dict[str, DataFrame]

# The sources each dimension and bridge is built from.
_READS = {
    "dim_date": ("rental", "payment"), "dim_customer": ("renter", "city"), "dim_film": ("film",), "dim_category": ("category",),
    "dim_actor": ("actor",), "dim_store": ("store", "staff", "city"), "dim_staff": ("staff",),
    "bridge_film_category": ("film_category", "film", "category"), "bridge_film_actor": ("film_actor", "film", "actor"),
}
# Natural id of each dimension, by the surrogate key that other tables hold.
_IDS = {
    "customer_key": ("dim_customer", "customer_id"), "film_key": ("dim_film", "film_id"), "store_key": ("dim_store", "store_id"),
    "staff_key": ("dim_staff", "staff_id"), "category_key": ("dim_category", "category_id"), "actor_key": ("dim_actor", "actor_id"),
}
_NATURAL_KEYS = {
    "dim_date": ["date_key"], "fact_rental": ["rental_id"], "fact_payment": ["payment_id"],
    "bridge_film_category": ["film_id", "category_id"], "bridge_film_actor": ["film_id", "actor_id"],
    **{table: [natural] for table, natural in _IDS.values()},
}


def _current(name: str, rows: DataFrame) -> DataFrame:
    """The rows of a source that count: the newest version of each id, each pair of a link table once."""
    if name == "rental":
        return current_rentals(rows)
    if name == "renter":
        return current_customers(rows)
    if name == "payment":
        return distinct_payments(rows)
    keys = rows.columns[:2] if name in ("film_category", "film_actor") else rows.columns[:1]
    return latest_by_key(rows, keys, ["last_update"]).select(*rows.columns)


def natural(name: str, table: DataFrame, dims: Tables) -> DataFrame:
    """``table`` with natural ids in place of surrogate keys, so that two builds can be compared."""
    own = _NATURAL_KEYS[name][0] if name in DIMENSIONS else None
    for key, (dim, natural_id) in _IDS.items():
        if key in table.columns:
            if own == natural_id:
                table = table.drop(key)
            else:
                ids = dims[dim].select(F.col(key), F.col(natural_id).alias(f"{natural_id}_"))
                table = table.join(ids, key, "left").drop(key).withColumnRenamed(f"{natural_id}_", natural_id)
    return table


def changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """One row with the numbers of keys ``inserted``, ``updated`` and ``deleted`` between two tables with unique keys.

    Other values are compared by a 64-bit hash of the row, so only that is shuffled.
    """
    values = sorted(c for c in before.columns if c not in keys)
    # A hash passes over NULLs, so it also takes in which values are NULL.
    row_hash = F.xxhash64(*[part for c in values for part in (F.col(c).isNull(), F.col(c))]) if values else F.lit(0)
    packed = lambda df, side: df.select(*keys, row_hash.alias(f"_{side}"))
    both = packed(before, 0).join(packed(after, 1), keys, "full")
    differ = F.col("_0") != F.col("_1")
    return both.agg(
        F.count_if(F.col("_0").isNull()).alias("inserted"),
        F.count_if(F.col("_0").isNotNull() & F.col("_1").isNotNull() & differ).alias("updated"),
        F.count_if(F.col("_1").isNull()).alias("deleted"),
    )


class IncrementalWarehouse:
    """A strict warehouse below ``path`` that :meth:`load` brings up to date; ``width`` ids make a range."""

    def __init__(self, spark: SparkSession, path: str, width: int = 1_000_000):
        self.spark = spark
        self.width = width
        self.store = OutputStore(spark, path)
        self.folders = self.store.locations()  # "<table>/<range>" or "<table>" -> folder, "" if the range is empty
        self.schemas: dict[str, str] = {}

    # ------------------------------------------------------------ stored tables

    def _range(self, key: str) -> Column:
        return F.floor(F.col(key) / F.lit(self.width)).cast("long")

    def _ranges(self, name: str) -> set[int]:
        return {int(n.rsplit("/", 1)[1]) for n in self.folders if n.startswith(f"{name}/")}

    def _read(self, name: str, schema, only: Iterable[int] | None = None, folders: dict[str, str] | None = None) -> DataFrame:
        folders = self.folders if folders is None else folders
        wanted = None if only is None else {f"{name}/{r}" for r in only}
        found = [f for n, f in folders.items() if f and (n in wanted if wanted is not None else n.startswith(f"{name}/"))]
        return self.spark.read.schema(schema).parquet(*found) if found else self.spark.createDataFrame([], schema)

    def _stage(self, name: str, content: DataFrame, key: str, touched: set[int]) -> dict[str, str]:
        """Write the complete new content of the touched ranges; they are not current yet."""
        column = "key_range"
        ranged = content.withColumn(column, self._range(key)).repartition(column)
        folder = self.store.stage({name: ranged}, partition_by=column)[name]
        filled = {r[0] for r in self.spark.read.schema(f"{column} long").parquet(folder).distinct().collect()} if touched else set()
        return {f"{name}/{r}": f"{folder}/{column}={r}" if r in filled else "" for r in touched}

    def tables(self) -> Tables:
        """The eleven warehouse tables as of the last load."""
        whole = self.store.read_staged({n: self.folders[n] for n in DIMENSIONS + BRIDGES})
        facts = {n: self._read(n, self.spark.read.parquet(self.folders[f"{n}-empty"]).schema) for n in ("fact_rental", "fact_payment")}
        return {n: (whole | facts)[n] for n in WAREHOUSE_TABLES}

    def marks(self) -> dict[str, dt.datetime]:
        """The newest ``last_update`` that has been loaded, per source table."""
        if "marks" not in self.folders:
            return {}
        return {r.source_table: r.high_water for r in self.spark.read.parquet(self.folders["marks"]).collect()}

    def report(self) -> DataFrame:
        """What the last load that found new rows did to each table."""
        return self.spark.read.schema(REPORT).parquet(self.folders["report"])

    # ------------------------------------------------------------ loading

    def load(self, sources: Tables, before: dt.datetime | None = None) -> DataFrame:
        """Apply source rows not loaded yet (with ``last_update`` below ``before``, if given); returns :meth:`report`.

        Without new rows nothing is written.
        """
        marks = self.marks()
        clock = lambda time: F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")
        fresh = {}
        for name, rows in sources.items():
            rows = rows.where(F.col("last_update") > clock(marks[name])) if name in marks else rows
            fresh[name] = rows.where(F.col("last_update") < clock(before)) if before else rows
        newest = reduce(DataFrame.union, [
            rows.agg(F.max("last_update").alias("high_water")).select(F.lit(name).alias("source_table"), "high_water")
            for name, rows in fresh.items()
        ]).where("high_water is not null").collect()
        if not newest and "report" in self.folders:
            return self.report()
        new_marks = marks | {r.source_table: r.high_water for r in newest}
        first = "report" not in self.folders
        changed = set(sources) if first else {r.source_table for r in newest}

        merged = run_all([(name, lambda name=name: self._merge(name, fresh[name])) for name in sources if name in changed])
        now = self.folders | {n: f for folders in merged.values() for n, f in folders.items()}
        touched = {name: {int(n.rsplit("/", 1)[1]) for n in folders} for name, folders in merged.items()}
        state = {name: self._read(name, SOURCE_SCHEMAS[name], folders=now) for name in sources}

        old = None if first else self.tables()
        now |= self._dimensions(state, [n for n in _READS if first or changed & set(_READS[n])], now)
        new = self.store.read_staged({n: now[n] for n in DIMENSIONS + BRIDGES})
        ranges = self._facts_to_renew(state, fresh, touched, old, new)
        keys = [new[n] for n in ("dim_customer", "dim_film", "dim_store", "dim_staff")]
        rentals = self._read("rental", SOURCE_SCHEMAS["rental"], ranges["fact_rental"], now)
        payments = self._read("payment", SOURCE_SCHEMAS["payment"], ranges["fact_payment"], now)
        paid_for = {r[0] for r in payments.select(self._range("rental_id")).distinct().collect() if r[0] is not None}
        facts = {
            "fact_rental": fact_rental(rentals, state["inventory"], *keys, STRICT),
            "fact_payment": fact_payment(
                payments, self._read("rental", SOURCE_SCHEMAS["rental"], paid_for, now), state["inventory"], *keys, STRICT
            ),
        }
        staged = run_all([
            (n, lambda n=n: self._stage(n, facts[n], _NATURAL_KEYS[n][0], ranges[n])) for n in facts
        ])
        if first:  # keeps the columns of a fact that may have no rows yet
            now |= self.store.stage({f"{n}-empty": df.limit(0) for n, df in facts.items()})
        now |= {n: f for folders in staged.values() for n, f in folders.items()}
        now |= self.store.stage({
            "report": self._report(old, new, facts, ranges, now),
            "marks": self.spark.createDataFrame(sorted(new_marks.items()), MARKS).coalesce(1),
        })
        self.store.commit({n: f for n, f in now.items() if self.folders.get(n) != f})
        self.folders = now
        return self.report()

    def _merge(self, name: str, rows: DataFrame) -> dict[str, str]:
        key = rows.columns[0]
        touched = {r[0] for r in rows.select(self._range(key)).distinct().collect()}
        stored = self._read(name, SOURCE_SCHEMAS[name], touched & self._ranges(name))
        return self._stage(name, _current(name, stored.unionByName(rows)), key, touched)

    def _dimensions(self, s: Tables, names: list[str], now: dict[str, str]) -> dict[str, str]:
        """Build and write the named dimensions, then the named bridges."""
        build: dict[str, Callable[[], DataFrame]] = {
            "dim_date": lambda: dim_date(s["rental"], s["payment"], STRICT),
            "dim_customer": lambda: dim_customer(s["renter"], s["city"], STRICT),
            "dim_film": lambda: dim_film(s["film"], STRICT),
            "dim_category": lambda: dim_category(s["category"]),
            "dim_actor": lambda: dim_actor(s["actor"], STRICT),
            "dim_store": lambda: dim_store(s["store"], s["staff"], s["city"], STRICT),
            "dim_staff": lambda: dim_staff(s["staff"], STRICT),
        }
        done = self.store.stage(run_all([(n, build[n]) for n in DIMENSIONS if n in names]))
        dims = self.store.read_staged({n: (now | done)[n] for n in DIMENSIONS})
        bridges = {
            "bridge_film_category": lambda: bridge_film_category(s["film_category"], dims["dim_film"], dims["dim_category"]),
            "bridge_film_actor": lambda: bridge_film_actor(s["film_actor"], dims["dim_film"], dims["dim_actor"]),
        }
        return done | self.store.stage({n: bridges[n]() for n in BRIDGES if n in names})

    def _facts_to_renew(
        self, state: Tables, fresh: Tables, touched: dict[str, set[int]], old: Tables | None, new: Tables
    ) -> dict[str, set[int]]:
        """Ranges of both facts with rows that may differ from the stored ones."""
        ranges = {"fact_rental": touched.get("rental", set()), "fact_payment": touched.get("payment", set())}
        if old is None:
            return ranges

        def moved(dim: str, key: str, *taken: str) -> DataFrame:
            """Ids that came, went, or changed their key or what facts take from them."""
            natural_id = _IDS[key][1]
            sides = [t[dim].select(natural_id, F.struct(key, *taken).alias(side)) for t, side in ((old, "a"), (new, "b"))]
            return sides[0].join(sides[1], natural_id, "full").where(~F.col("a").eqNullSafe(F.col("b"))).select(natural_id)

        stores, customers = moved("dim_store", "store_key"), moved("dim_customer", "customer_key")
        copies = state["inventory"]
        copies = reduce(DataFrame.union, [
            fresh["inventory"].select("inventory_id"),
            copies.join(moved("dim_film", "film_key", "rental_duration_days"), "film_id", "left_semi").select("inventory_id"),
            copies.join(stores, "store_id", "left_semi").select("inventory_id"),
        ]).distinct()
        staff = moved("dim_staff", "staff_key", "store_id")
        tills = staff.union(new["dim_staff"].join(stores, "store_id", "left_semi").select("staff_id")).distinct()
        rentals = fresh["rental"].select("rental_id").union(
            state["rental"].join(copies, "inventory_id", "left_semi").select("rental_id")
        ).distinct()

        def holding(name: str, key: str, ids: list[DataFrame]) -> set[int]:
            rows = [state[name].join(i, i.columns[0], "left_semi").select(self._range(key).alias("r")) for i in ids]
            return {r[0] for r in reduce(DataFrame.union, rows).distinct().collect()}

        ranges["fact_rental"] |= holding("rental", "rental_id", [copies, customers, staff])
        ranges["fact_payment"] |= holding("payment", "payment_id", [rentals, customers, tills])
        return ranges

    def _report(
        self, old: Tables | None, new: Tables, facts: Tables, ranges: dict[str, set[int]], now: dict[str, str]
    ) -> DataFrame:
        rows = []
        for name in WAREHOUSE_TABLES:
            if name in facts:
                schema = facts[name].schema
                after, part = self._read(name, schema, folders=now), self._read(name, schema, ranges[name], now)
                stored, was = self._read(name, schema), self._read(name, schema, ranges[name])
            else:
                after = part = new[name]
                stored = was = old[name] if old else after.limit(0)
            rows_before, rows_after = (df.agg(F.count("*").alias(n)) for df, n in ((stored, "rows_before"), (after, "rows_after")))
            if old:
                done = changes(natural(name, was, old), natural(name, part, new), _NATURAL_KEYS[name])
            else:  # nothing was stored, so there is nothing to compare
                done = part.agg(F.count("*").alias("inserted"), F.lit(0).alias("updated"), F.lit(0).alias("deleted"))
            rows.append(done.crossJoin(rows_before).crossJoin(rows_after).withColumn("table_name", F.lit(name)))
        columns = [c.split()[0] for c in REPORT.split(", ")]
        return reduce(DataFrame.unionByName, rows).select(*columns).coalesce(1)
