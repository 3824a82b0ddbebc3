"""Load verification: reconciliation with the source, totals and build summaries.

All comparisons are one-row aggregates; two-row and three-row results are
stacked with ``inline`` rather than joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.current import current_rentals, distinct_payments

Tables = dict[str, DataFrame]
TOLERANCE = 0.01


def reconciliation(src: dict[str, DataFrame], wh: Tables) -> DataFrame:
    """Rental count, payment count and revenue: source versus warehouse, PASS or FAIL.

    Counts must be equal; revenue must differ by less than 0.01.
    """
    rentals = current_rentals(src["rental"]).agg(F.count(F.lit(1)).alias("r"))
    payments = distinct_payments(src["payment"]).agg(
        F.count(F.lit(1)).alias("p"), F.sum("amount").alias("amt")
    )
    fr = wh["fact_rental"].agg(F.count(F.lit(1)).alias("fr"))
    fp = wh["fact_payment"].agg(F.count(F.lit(1)).alias("fp"), F.sum("payment_amount").alias("famt"))
    one = rentals.crossJoin(payments).crossJoin(fr).crossJoin(fp)
    dec = "decimal(20,2)"
    rows = F.array(
        F.struct(F.lit("Total Rentals").alias("check_name"), F.col("r").cast(dec).alias("oltp_value"),
                 F.col("fr").cast(dec).alias("dw_value"), F.lit("count").alias("kind")),
        F.struct(F.lit("Total Payments").alias("check_name"), F.col("p").cast(dec).alias("oltp_value"),
                 F.col("fp").cast(dec).alias("dw_value"), F.lit("count").alias("kind")),
        F.struct(F.lit("Total Revenue").alias("check_name"), F.col("amt").cast(dec).alias("oltp_value"),
                 F.col("famt").cast(dec).alias("dw_value"), F.lit("amount").alias("kind")),
    )
    stacked = one.select(F.inline(rows))
    ok = F.when(
        F.col("kind") == "count", F.col("oltp_value") == F.col("dw_value")
    ).otherwise(F.abs(F.coalesce("oltp_value", F.lit(0)) - F.coalesce("dw_value", F.lit(0))) < TOLERANCE)
    return stacked.select(
        "check_name", "oltp_value", "dw_value",
        F.when(F.coalesce(ok, F.lit(False)), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


def payment_totals(payment: DataFrame, fact_payment: DataFrame) -> DataFrame:
    """Payment total and record count as delivered and as loaded, two rows."""
    src = payment.agg(F.sum("amount").alias("a"), F.count(F.lit(1)).alias("n"))
    dw = fact_payment.agg(F.sum("payment_amount").alias("fa"), F.count(F.lit(1)).alias("fn"))
    rows = F.array(
        F.struct(F.lit("OLTP Total Payment Amount").alias("source"),
                 F.col("a").cast("decimal(22,2)").alias("total_amount"), F.col("n").alias("total_records")),
        F.struct(F.lit("DW Total Payment Amount").alias("source"),
                 F.col("fa").cast("decimal(22,2)").alias("total_amount"), F.col("fn").alias("total_records")),
    )
    return src.crossJoin(dw).select(F.inline(rows))


def build_stats(wh: Tables) -> DataFrame:
    """Calendar range, returned, open and late rentals and total revenue of a build."""
    days = wh["dim_date"].where(F.col("date_key") != -1).agg(
        F.min("full_date").alias("first_date"), F.max("full_date").alias("last_date"),
        F.count(F.lit(1)).alias("calendar_days"),
    )
    rentals = wh["fact_rental"].agg(
        F.count_if(F.col("is_returned") == 1).alias("returned_rentals"),
        F.count_if(F.col("is_returned") == 0).alias("open_rentals"),
        F.count_if(F.col("is_late_return") == 1).alias("late_returns"),
    )
    revenue = wh["fact_payment"].agg(
        F.coalesce(F.sum("payment_amount"), F.lit(0)).cast("decimal(22,2)").alias("total_revenue")
    )
    return days.crossJoin(rentals).crossJoin(revenue)


def load_status_lines(counts: DataFrame) -> DataFrame:
    """'<table> loaded: <n> rows' for each (table_name, row_count) row."""
    return counts.select(
        "table_name",
        F.format_string("%s loaded: %d rows", F.col("table_name"), F.col("row_count")).alias("status"),
    )
