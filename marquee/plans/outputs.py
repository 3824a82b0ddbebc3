"""Published outputs: tables replaced by publishing a new version, never by deleting the old one.

Each publication writes every table into a fresh folder of its own
(``<root>/<name>/run=<id>``) and then appends one manifest record per
table in a single write; readers resolve a name through the newest manifest
record.  A set of tables published together therefore becomes visible at
once, readers never see a half-written table, and earlier versions stay on
disk untouched (removing them is left to the owner of the folder).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.concurrent import run_all

MANIFEST_SCHEMA = "name string, location string, published_at timestamp_ntz, run string"


class OutputStore:
    """Named tables below ``root``, replaced by publishing new versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except AnalysisException:
            return None

    def locations(self) -> dict[str, str]:
        """Current folder of every published name (the manifest is one small row per publication)."""
        manifest = self._manifest()
        if manifest is None:
            return {}
        latest = manifest.groupBy("name").agg(F.max_by("location", F.struct("published_at", "run")).alias("location"))
        return {r.name: r.location for r in latest.collect()}

    def location(self, name: str) -> str:
        where = self.locations().get(name)
        if where is None:
            raise KeyError(f"{name} has not been published under {self.root}")
        return where

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    def read_all(self, names: list[str]) -> dict[str, DataFrame]:
        """Several published tables, resolving the manifest once."""
        where = self.locations()
        return {name: self.spark.read.parquet(where[name]) for name in names}

    def stage(
        self, tables: dict[str, DataFrame], order: list[list[str]] | None = None, partition_by: str | None = None
    ) -> dict[str, str]:
        """Write ``tables`` to new folders, with a part for each ``partition_by`` value, without making them current.

        Groups in ``order`` are written one after another, the tables of a
        group concurrently.  Returns name -> folder, for :meth:`commit`.
        A staged set that is never committed is never read.
        """
        run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        folders = {name: f"{self.root}/{name}/run={run}" for name in tables}
        for group in order or [list(tables)]:
            run_all([
                (name, lambda name=name: tables[name].write.mode("errorifexists").parquet(folders[name], partitionBy=partition_by))
                for name in group if name in tables
            ])
        return folders

    def read_staged(self, folders: dict[str, str]) -> dict[str, DataFrame]:
        return {name: self.spark.read.parquet(folder) for name, folder in folders.items()}

    def commit(self, folders: dict[str, str]) -> None:
        """Make staged folders current, all in one manifest append."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        run = next(iter(folders.values())).rsplit("run=", 1)[-1] if folders else ""
        records = [(name, folder, now, run) for name, folder in folders.items()]
        self.spark.createDataFrame(records, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest_path)

    def publish(self, tables: dict[str, DataFrame], order: list[list[str]] | None = None) -> dict[str, str]:
        """Stage ``tables`` and make them current together.  Returns name -> folder."""
        folders = self.stage(tables, order)
        self.commit(folders)
        return folders
