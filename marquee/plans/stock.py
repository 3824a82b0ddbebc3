"""What the copies of a film are worth to the business: how often all are out, and when they have paid for themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.plans.reports import DEFAULT_AS_OF


def stock_need(rentals: DataFrame, inventory: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per store and film its ``copies``, the most that were ever out, and the days on which none was left.

    A copy is out from the rental day up to the day before its return, or
    through ``as_of``.  Only the days on which the number of copies out changes
    are kept, so a rental of years costs no more rows than one of a day.
    """
    after = F.date_add(F.lit(as_of), 1)
    day = lambda c: F.col(c).cast("date")
    stays = (
        rentals.where("rental_date is not null and (return_date is null or return_date >= rental_date)")
        .join(inventory.select("inventory_id", "store_id", "film_id"), "inventory_id")
        .select("store_id", "film_id", "inventory_id", day("rental_date").alias("start"), F.least(F.coalesce(day("return_date"), after), after).alias("end"))
        .where("start < end")
    )
    # Of overlapping stays of one copy, each keeps only the days after all earlier ones.
    earlier = Window.partitionBy("store_id", "film_id", "inventory_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    apart = stays.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where("start < end")
    changes = (
        apart.select("store_id", "film_id", F.inline(F.expr("array(struct(start as day, 1 as change), struct(end as day, -1 as change))")))
        .groupBy("store_id", "film_id", "day").agg(F.sum("change").alias("change")).where("change != 0")
    )
    in_order = Window.partitionBy("store_id", "film_id").orderBy("day")
    levels = changes.select(
        "store_id", "film_id", "day", F.sum("change").over(in_order).alias("out"), F.datediff(F.lead("day").over(in_order), "day").alias("days")
    )
    # Neighbouring levels differ, so a time without any copy left is one row however long it is.
    none_left = F.when(F.col("out") == F.col("copies"), F.col("days"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return (
        inventory.groupBy("store_id", "film_id").agg(F.count(F.lit(1)).alias("copies")).join(levels, ["store_id", "film_id"], "left")
        .groupBy("store_id", "film_id", "copies").agg(
            count(F.max("out")).alias("most_out"),
            F.min_by("day", F.struct(-F.col("out"), F.col("day"))).alias("peak_day"),
            count(F.sum(none_left)).alias("stockout_days"), count(F.max(none_left)).alias("longest_run"),
        )
    )


def payback(wh: dict[str, DataFrame], inventory: DataFrame) -> DataFrame:
    """Per film what its copies cost, what they earned, and the first day by whose end they had earned it.

    Payments are summed up per film and day first; running totals then go over
    days, of which no film has many.  A later refund takes no day back.
    """
    copies = inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    cost = (F.col("copies") * F.col("replacement_cost")).cast("decimal(22,2)")
    films = wh["dim_film"].select("film_key", "film_id", "replacement_cost").join(copies, "film_id").select("film_key", "film_id", "copies", cost.alias("cost"))
    daily = wh["fact_payment"].where("film_key is not null").groupBy("film_key", "date_key").agg(F.sum("payment_amount").alias("revenue"))
    earned = daily.withColumn("earned", F.sum("revenue").over(Window.partitionBy("film_key").orderBy("date_key")))
    paid_back = F.min(F.when(F.col("earned") >= F.col("cost"), F.col("date_key")))
    return films.join(earned, "film_key", "left").groupBy("film_id", "copies", "cost").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        F.to_date(paid_back.cast("string"), "yyyyMMdd").alias("payback_day"),
    )
