"""Building, storing and reopening the eleven-table star schema.

``build_tables`` returns lazy plans for every warehouse table under one
profile.  :class:`Warehouse` stores tables as Parquet datasets below one
folder, registers them in a catalog namespace with a comment each, and
reads them back.  :func:`loaded_warehouse` opens the one that a refresh stored
for a source folder, or builds tables to read if there is none, so reports and
audits read stored tables, in later sessions too.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import LENIENT, STRICT
from marquee.plans.current import current_customers, current_rentals, distinct_payments
from marquee.plans.dimensions import (
    bridge_film_actor,
    bridge_film_category,
    dim_actor,
    dim_category,
    dim_customer,
    dim_date,
    dim_film,
    dim_staff,
    dim_store,
)
from marquee.operators.concurrent import run_all
from marquee.operators.staging import staged
from marquee.plans.outputs import OutputStore
from marquee.plans.facts import fact_payment, fact_rental
from marquee.session import scratch_path
from marquee.sources.jdbc import write_jdbc
from marquee.sources.reader import load_sources

DIMENSIONS = (
    "dim_date", "dim_customer", "dim_film", "dim_category", "dim_actor", "dim_store", "dim_staff",
)
BRIDGES = ("bridge_film_category", "bridge_film_actor")
FACTS = ("fact_rental", "fact_payment")
# Load order: dimensions before the bridges that read their keys, facts last.
WAREHOUSE_TABLES = DIMENSIONS + BRIDGES + FACTS

TABLE_COMMENTS = {
    "dim_date": "Calendar: one row per day (yyyymmdd key) plus the -1 not-yet-returned member; from rental, payment",
    "dim_customer": "Customers: one row per current customer with flattened address, city and country; from renter, city",
    "dim_film": "Films: one row per film with spoken and original language embedded; from film",
    "dim_category": "Film genres: one row per category; from category",
    "dim_actor": "Actors: one row per actor with a proper-cased full name; from actor",
    "dim_store": "Stores: one row per store with manager name and flattened geography; from store, staff, city",
    "dim_staff": "Staff: one row per employee with status label and home store id; from staff",
    "bridge_film_category": "Film-to-category pairs in surrogate keys; from film_category",
    "bridge_film_actor": "Film-to-actor pairs in surrogate keys; from film_actor",
    "fact_rental": "Rentals: one row per current rental with durations, lateness and six keys; from rental, inventory",
    "fact_payment": "Payments: one row per payment with date, customer, staff, store and film keys; from payment, rental, inventory",
}


def prepare_inputs(sources: dict[str, DataFrame], materialise: bool = False) -> dict[str, DataFrame]:
    """Current rentals, current customers and distinct payments, shared by several tables.

    With ``materialise`` the current rentals and distinct payments (shuffles of
    the largest tables) are stored once instead of being recomputed by every
    consumer.
    """
    rentals = current_rentals(sources["rental"])
    payments = distinct_payments(sources["payment"].drop("last_update"))
    if materialise:
        rentals = staged(rentals, "current-rentals")
        payments = staged(payments, "distinct-payments")
    return {
        "rentals": rentals,
        "customers": current_customers(sources["renter"]),
        "payments": payments,
    }


def build_tables(
    sources: dict[str, DataFrame], profile: str = STRICT, prepared: dict[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """Plans for all eleven warehouse tables of one profile.

    Surrogate keys are assigned (and their frames checkpointed) while the
    dimensions are built, the dimensions concurrently; bridges and facts
    stay lazy.
    """
    prepared = prepared or prepare_inputs(sources)
    rentals, customers, payments = prepared["rentals"], prepared["customers"], prepared["payments"]
    dims = run_all([
        ("dim_date", lambda: dim_date(rentals, sources["payment"], profile)),
        ("dim_customer", lambda: dim_customer(customers, sources["city"], profile)),
        ("dim_film", lambda: dim_film(sources["film"], profile)),
        ("dim_category", lambda: dim_category(sources["category"])),
        ("dim_actor", lambda: dim_actor(sources["actor"], profile)),
        ("dim_store", lambda: dim_store(sources["store"], sources["staff"], sources["city"], profile)),
        ("dim_staff", lambda: dim_staff(sources["staff"], profile)),
    ])
    tables: dict[str, DataFrame] = dict(dims)
    tables["bridge_film_category"] = bridge_film_category(
        sources["film_category"], tables["dim_film"], tables["dim_category"]
    )
    tables["bridge_film_actor"] = bridge_film_actor(
        sources["film_actor"], tables["dim_film"], tables["dim_actor"]
    )
    tables["fact_rental"] = fact_rental(
        rentals, sources["inventory"], tables["dim_customer"], tables["dim_film"],
        tables["dim_store"], tables["dim_staff"], profile,
    )
    tables["fact_payment"] = fact_payment(
        payments, rentals, sources["inventory"], tables["dim_customer"], tables["dim_film"],
        tables["dim_store"], tables["dim_staff"], profile,
    )
    return tables


class Warehouse:
    """Warehouse tables stored as Parquet below ``path`` and named in catalog ``namespace``.

    A refresh publishes all eleven tables as new versions and switches them
    together (see :class:`~marquee.plans.outputs.OutputStore`); the catalog
    tables are then pointed at the new folders.  Nothing earlier is deleted.
    An object resolves the current versions once (or learns them when it
    publishes); open a new one to see versions published elsewhere later.
    """

    def __init__(self, spark: SparkSession, path: str, namespace: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.namespace = namespace
        self.store = OutputStore(spark, self.path)
        self._locations: dict[str, str] | None = None

    def locations(self) -> dict[str, str]:
        if self._locations is None:
            self._locations = self.store.locations()
        return self._locations

    def table_path(self, name: str) -> str:
        """Folder holding the current version of a table."""
        where = self.locations().get(name)
        if where is None:
            raise KeyError(f"{name} has not been published under {self.path}")
        return where

    def table(self, name: str) -> DataFrame:
        """Read a stored table back from storage."""
        return self.spark.read.parquet(self.table_path(name))

    def tables(self) -> dict[str, DataFrame]:
        locations = self.locations()
        missing = [n for n in WAREHOUSE_TABLES if n not in locations]
        if missing:
            raise KeyError(f"warehouse under {self.path} lacks {', '.join(missing)}")
        return {name: self.spark.read.parquet(locations[name]) for name in WAREHOUSE_TABLES}

    def create_namespace(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.namespace} LOCATION '{self.path}/_catalog'"
        )

    def _register(self, name: str, location: str) -> None:
        """Point the catalog table at ``location`` (an external table: dropping it keeps the files)."""
        qualified = f"{self.namespace}.{name}"
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        comment = TABLE_COMMENTS.get(name, name).replace("'", "")
        self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}' COMMENT '{comment}'")

    def register_missing(self) -> None:
        """Name the stored tables in this session's catalog, unless they are there already."""
        self.create_namespace()
        for name in WAREHOUSE_TABLES:
            if not self.spark.catalog.tableExists(f"{self.namespace}.{name}"):
                self._register(name, self.table_path(name))

    def stage(self, tables: dict[str, DataFrame]) -> dict[str, str]:
        """Write all tables to new folders, dimensions, then bridges, then facts; nothing switches yet."""
        order = [[n for n in group if n in tables] for group in (DIMENSIONS, BRIDGES, FACTS)]
        order.append([n for n in tables if n not in WAREHOUSE_TABLES])
        return self.store.stage(tables, order)

    def commit(self, folders: dict[str, str]) -> None:
        """Switch readers and the catalog to staged folders, all tables together."""
        self.create_namespace()
        self.store.commit(folders)
        self._locations = {**self.locations(), **folders}
        for name, location in folders.items():
            self._register(name, location)

    def write_all(self, tables: dict[str, DataFrame]) -> None:
        """Publish all tables: stage them, then switch to them together."""
        self.commit(self.stage(tables))

    def write(self, name: str, df: DataFrame) -> None:
        """Publish a new version of one table."""
        self.write_all({name: df})

    def append(self, name: str, df: DataFrame) -> None:
        """Publish a new version of a stored table with more rows, columns matched by name."""
        stored = self.table(name)
        self.write(name, stored.unionByName(df.select(*stored.columns)))

    def register_views(self, prefix: str = "") -> None:
        """Expose the stored tables as temporary views for ``spark.sql`` queries."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(f"{prefix}{name}")


def export_jdbc(tables: dict[str, DataFrame], url: str, options: dict[str, str] | None = None) -> None:
    """Load the warehouse tables into a database, dimensions before bridges before facts."""
    for name in WAREHOUSE_TABLES:
        write_jdbc(tables[name], url, name, "overwrite", options)


def _digest(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()[:10]


def default_warehouse(spark: SparkSession, root: str, profile: str = STRICT) -> Warehouse:
    """The warehouse location used for a source folder when none is given."""
    tag = _digest(f"{root.rstrip('/')}|{profile}")
    return Warehouse(spark, scratch_path(spark, "warehouse", tag), f"rental_dw_{profile}_{tag}")


def loaded_warehouse(spark: SparkSession, root: str, profile: str = STRICT) -> Warehouse:
    """The warehouse that a refresh stored for ``root``, in whichever session.

    If there is none, because none ran or the last was refused, the tables are
    built to be read, and kept apart: only a refresh stores a warehouse.
    """
    wh = default_warehouse(spark, root, profile)
    if set(WAREHOUSE_TABLES) <= set(wh.locations()):
        return wh
    unchecked = Warehouse(spark, f"{wh.path}_unchecked", f"{wh.namespace}_unchecked")
    if not set(WAREHOUSE_TABLES) <= set(unchecked.locations()):
        sources = load_sources(spark, root)
        unchecked.write_all(build_tables(sources, profile, prepare_inputs(sources, materialise=True)))
    return unchecked


__all__ = [
    "BRIDGES", "DIMENSIONS", "FACTS", "LENIENT", "STRICT", "TABLE_COMMENTS", "WAREHOUSE_TABLES",
    "Warehouse", "build_tables", "export_jdbc", "prepare_inputs", "default_warehouse", "loaded_warehouse",
]
