"""Reports for finance and marketing over decoded transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.dates import sale_time
from shopstream.functions.money import cents, to_money
from shopstream.schema import ARRIVAL_ORDER


def _month(time: Column) -> Column:
    """First day of the time's month."""
    return F.trunc(time.cast("date"), "month")


def customer_retention(latest: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought again later.

    ``latest`` holds each transaction once.  A purchase has a customer and an
    amount above 0.  One row per first month (``cohort_month``) and number of
    months since, where anyone of the cohort bought.  Each customer is reduced
    to a set of months before the shuffle.
    """
    customers = (latest.where(F.col("customer_id").isNotNull() & (F.col("total_amount") > 0))
                 .groupBy("customer_id").agg(F.collect_set(_month(sale_time())).alias("months")))
    after = F.months_between("month", "cohort_month").cast("int")
    counts = (customers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", after.alias("months_after")).agg(F.count(F.lit(1)).alias("customers")))
    size = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_size", size)
            .select("cohort_month", "months_after", "cohort_size", "customers",
                    (F.col("customers") / F.col("cohort_size")).alias("retention")))


def top_products_per_month(latest: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best-selling products of each month; equal sales share a rank,
    so a month can have more rows.  Every task keeps only its own best products
    of a month before the shuffle by month."""
    t = sale_time()
    totals = (latest.where(F.col("product_id").isNotNull())
              .groupBy(F.year(t).alias("year"), F.month(t).alias("month"), "product_id")
              .agg(F.sum(cents("total_amount")).alias("total")))
    best_first = Window.partitionBy("year", "month").orderBy(F.col("total").desc())
    return (totals.withColumn("rank", F.rank().over(best_first)).where(F.col("rank") <= top)
            .select("year", "month", "rank", "product_id", to_money("total").alias("total_sales")))


def month_close_restatement(tx: DataFrame) -> DataFrame:
    """How far each month's sales moved after the month was closed.

    ``tx`` holds every accepted message.  A transaction counts with its last
    message: of those before the end of the month for ``sales_at_close``, of all
    for ``sales_now``.  So a message counts at the close of its own sale month if it
    came before it and the next message of its id, if any, didn't.
    """
    month = _month(sale_time())
    messages = tx.select("transaction_id", month.alias("month"), cents("total_amount").alias("amount"), *ARRIVAL_ORDER)
    following = F.lead("message_ts").over(Window.partitionBy("transaction_id").orderBy(*ARRIVAL_ORDER))
    close = F.add_months("month", 1).cast("timestamp")
    counted = messages.withColumn("next_ts", following).select(
        "month", "amount", F.col("next_ts").isNull().alias("now"),
        ((F.col("message_ts") < close) & (F.col("next_ts").isNull() | (F.col("next_ts") >= close))).alias("at_close"))

    def total(flag: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("amount"))), F.lit(0))

    return (counted.where("now OR at_close").groupBy("month")
            .agg(total("at_close").alias("closed"), total("now").alias("current"))
            .select(F.year("month").alias("year"), F.month("month").alias("month"), to_money("closed").alias("sales_at_close"),
                    to_money("current").alias("sales_now"), to_money(F.col("current") - F.col("closed")).alias("change")))
