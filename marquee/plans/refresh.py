"""Full refreshes of the star schema, with the checks that guard a load.

``strict``: run the source quality gate (report only), build the eleven
tables and write them (dimensions, bridges, facts) to new folders, audit
the declared constraints on the written files and stop on any violation,
and only then switch the warehouse to the new folders; finally reconcile
the tables read back with the source.  A failed audit leaves the current
warehouse untouched.

``lenient``: write each table to a new folder and validate it against its
column contract right after; switch to all eleven only when every one passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.concurrent import run_all
from marquee.operators.staging import staged
from marquee.plans import LENIENT, STRICT
from marquee.plans.contracts import constraint_audit, table_validation
from marquee.plans.outputs import OutputStore
from marquee.plans.quality import source_quality_gate
from marquee.plans.reconcile import load_status_lines, reconciliation
from marquee.plans.warehouse import BRIDGES, DIMENSIONS, FACTS, WAREHOUSE_TABLES, Warehouse, build_tables, prepare_inputs
from marquee.sources.reader import load_sources


class ConstraintViolation(RuntimeError):
    """The built warehouse breaks a declared key, NOT NULL column or foreign key."""


def _row_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in wh.tables().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_strict(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    """Rebuild and replace the strict warehouse; returns (table_name, row_count)."""
    src = load_sources(spark, root)
    prepared = prepare_inputs(src, materialise=True)
    reports = OutputStore(spark, f"{wh.path}/_reports")
    reports.publish({"source_quality_gate": source_quality_gate(src, prepared["rentals"])})
    folders = wh.stage(build_tables(src, STRICT, prepared))
    reports.publish({"constraint_violations": constraint_audit(wh.store.read_staged(folders))})
    found = reports.read("constraint_violations").count()
    if found:
        raise ConstraintViolation(
            f"{found} values break the warehouse's constraints; they are listed in {reports.location('constraint_violations')}"
        )
    wh.commit(folders)
    counts = _row_counts(spark, wh).checkpoint(eager=True)
    reports.publish({
        "load_status_lines": load_status_lines(counts),
        "reconciliation": reconciliation(src, wh.tables()),
    })
    return counts


def refresh_lenient(spark: SparkSession, root: str, wh: Warehouse, report_root: str) -> DataFrame:
    """Validate and, only if all pass, replace the lenient warehouse.

    Returns (table_name, row_count, validation, loaded).  The per-column
    validation report is published as ``validation`` under ``report_root``
    either way.
    """
    src = load_sources(spark, root)
    tables = build_tables(src, LENIENT, prepare_inputs(src, materialise=True))

    def write_and_validate(name: str) -> tuple[str, DataFrame]:
        folder = wh.stage({name: tables[name]})[name]
        return folder, staged(table_validation(spark.read.parquet(folder), name), f"validation-{name}")

    done = {}
    for group in (DIMENSIONS, BRIDGES, FACTS):
        done |= run_all([(name, lambda name=name: write_and_validate(name)) for name in group])
    folders = {name: folder for name, (folder, _) in done.items()}
    tables = wh.store.read_staged(folders)
    OutputStore(spark, report_root).publish({"validation": reduce(DataFrame.unionByName, [r for _, r in done.values()])})
    report = OutputStore(spark, report_root).read("validation")
    summary = report.groupBy("table_name").agg(
        F.when(F.count_if(F.col("status") == "FAIL") > 0, F.lit("FAIL")).otherwise(F.lit("PASS")).alias("validation")
    )
    all_pass = summary.where(F.col("validation") == "FAIL").limit(1).count() == 0
    if all_pass:
        wh.commit(folders)
        OutputStore(spark, f"{wh.path}/_reports").publish({"reconciliation": reconciliation(src, wh.tables())})
    counts = [
        tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in WAREHOUSE_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.join(summary, "table_name").select(
        "table_name", F.col("row_count").cast("long"), "validation", F.lit(all_pass).alias("loaded")
    )
