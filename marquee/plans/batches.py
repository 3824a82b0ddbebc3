"""Loading payments in batches that are taken or refused as a whole.

A batch holds the payments that one staff member took on one day.  Payments
are judged once and stored; batches without a broken payment are appended to
the payments stored earlier, which are not written again.  The appended rows
are checked against their contract while they are written, so nothing is
scanned a second time, and they only become visible if none breaks it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.operators.staging import staged
from marquee.plans.contracts import ColumnRule
from marquee.plans.outputs import OutputStore

BATCH = ["staff_id", "payment_day"]

PAYMENT_RULES = [
    ColumnRule("payment_id"), ColumnRule("payment_date"), ColumnRule("staff_id"), ColumnRule("customer_id"),
    ColumnRule("amount", check=lambda amount: amount >= 0),
]


class BrokenContract(RuntimeError):
    """Rows that were about to be stored break their table's contract."""


def stage_checked(store: OutputStore, name: str, df: DataFrame, rules: Sequence[ColumnRule]) -> tuple[str, int]:
    """Write ``df`` to a new folder and count broken rules in the same pass; returns the folder and its rows.

    Required columns and value checks are counted, uniqueness is not.  Raises
    :class:`BrokenContract` if anything is broken; the folder is then never read.
    """
    seen = Observation(f"{name}-{uuid.uuid4().hex}")
    counts = [F.count("*").alias("rows")]
    for rule in rules:
        value = F.col(rule.column)
        if rule.required:
            counts.append(F.count_if(value.isNull()).alias(f"{rule.column} missing"))
        if rule.check is not None:
            counts.append(F.count_if(~rule.check(value)).alias(f"{rule.column} out of range"))
    folder = store.stage({name: df.observe(seen, *counts)})[name]
    found = dict(seen.get)
    rows = found.pop("rows")
    broken = [f"{what} in {n} rows" for what, n in found.items() if n]
    if broken:
        raise BrokenContract(f"{name}: {', '.join(broken)}")
    return folder, rows


class PaymentBatches:
    """Payments below ``path``: ``payments`` in one part for each load, and the ``refused`` batches of the last."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = OutputStore(spark, path)

    def payments(self) -> DataFrame | None:
        """All payments loaded so far, None before the first."""
        parts = [folder for name, folder in self.store.locations().items() if name.startswith("payments/")]
        return self.spark.read.parquet(*parts) if parts else None

    def load(self, payments: DataFrame, renter: DataFrame, staff: DataFrame) -> DataFrame:
        """Load every batch without a failing payment; one row per batch.

        A payment fails if its amount is negative or its customer or staff
        member is unknown.  Payments stored earlier are not stored again.
        """
        known = lambda df, column: df.select(column).distinct().withColumn(f"{column}_known", F.lit(True))
        fails = (F.col("amount") < 0) | F.col("customer_id_known").isNull() | F.col("staff_id_known").isNull()
        judged = staged(
            payments.join(known(renter, "customer_id"), "customer_id", "left").join(known(staff, "staff_id"), "staff_id", "left")
            .select(*payments.columns, F.to_date("payment_date").alias("payment_day"), fails.alias("failing")),
            "judged-payments",
        )
        batches = staged(
            judged.groupBy(*BATCH).agg(
                F.count("*").alias("delivered"), F.count_if("failing").alias("failing"), F.sum("amount").alias("amount")
            ),
            "payment-batches",
        )
        taken = judged.join(batches.where("failing = 0").select(*BATCH), BATCH, "left_semi").select(*payments.columns)
        stored = self.payments()
        if stored is not None:
            taken = taken.join(stored.select("payment_id"), "payment_id", "left_anti").select(*payments.columns)
        part, rows = stage_checked(self.store, "payments", taken, PAYMENT_RULES)
        refused = judged.join(batches.where("failing > 0").select(*BATCH), BATCH, "left_semi")
        folders = self.store.stage({"refused": refused})
        if rows:
            folders[f"payments/{part.rsplit('=', 1)[1]}"] = part
        self.store.commit(folders)
        loaded = F.col("failing") == 0
        return batches.select(
            *BATCH, "delivered", "failing", loaded.alias("loaded"),
            F.when(loaded, F.col("amount")).otherwise(F.lit(0)).cast("decimal(22,2)").alias("loaded_amount"),
        )
