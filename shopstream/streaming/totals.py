"""Unbounded streaming sales totals (no watermark: a sale counts however late).

The state is one decimal sum per group key, kept by Spark's stateful
aggregation in the query checkpoint.  Each micro-batch emits the groups it
changed with their absolute totals (``update`` mode), which are upserted, so
replaying a batch rewrites the same values.

``sales_stream`` maintains the three stored sales tables from one state of
(sale date, category) sums: the changed pairs are upserted into a table of
daily sums, and the cumulative category rows, day totals and month totals
touched by the batch are recomputed from that table.  Its size is bounded by
dates times categories, not by the number of transactions; a late sale
updates every later cumulative row of its category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.dates import sale_time
from shopstream.functions.money import cents, to_money
from shopstream.operators.decode import decode_transactions
from shopstream.operators.sales import cumulate_daily_sums
from shopstream.schema import ARRIVAL_ORDER
from shopstream.sinks.keyed_table import KeyedTable
from shopstream.streaming.common import for_each_batch, start, upkeep

DAILY_SUMS_SCHEMA = T.StructType([
    T.StructField("transaction_date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("day_sum", T.DecimalType(38, 2)),
])
DAILY_SUMS_KEYS = ["transaction_date", "category"]


def keyed_totals_stream(messages: DataFrame, keys: list[Column], table: KeyedTable,
                        checkpoint: str, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Running sum of amounts per key, upserted into ``table`` (key columns
    plus ``total_sales``) for the keys each micro-batch changed."""
    state = (decode_transactions(messages).groupBy(*keys)
             .agg(F.sum(cents("total_amount")).alias("_sum")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.withColumn("total_sales", to_money(F.col("_sum"))).drop("_sum"))
        upkeep(table)

    return start(for_each_batch(state, handle, "update"), checkpoint, available_now, processing_time)


def month_of_year_stream(messages: DataFrame, table: KeyedTable, checkpoint: str,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Month-of-year totals as a stream: per month number, the sum over
    all years and the year of the earliest-arriving sale of that month."""
    t = sale_time()
    state = (decode_transactions(messages)
             .groupBy(F.month(t).cast("int").alias("month"))
             .agg(F.min_by(F.year(t).cast("int"), F.struct(*ARRIVAL_ORDER)).alias("first_year"),
                  F.sum(cents("total_amount")).alias("_sum")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.select("first_year", "month", to_money(F.col("_sum")).alias("total_sales")))
        upkeep(table)

    return start(for_each_batch(state, handle, "update"), checkpoint, available_now, processing_time)


def refresh_sales_tables(changed: DataFrame, daily: KeyedTable, category: KeyedTable | None,
                         day: KeyedTable | None, month: KeyedTable | None) -> None:
    """Recompute the sales rows that ``changed`` (date, category pairs) touch
    from the table of daily sums, and upsert them."""
    sums = daily.read()
    if category is not None:
        touched = changed.select("category").distinct()
        category.upsert(cumulate_daily_sums(sums.join(touched, "category")))
    if day is not None:
        dates = changed.select("transaction_date").distinct()
        day.upsert(sums.join(dates, "transaction_date").groupBy("transaction_date")
                   .agg(to_money(F.sum("day_sum")).alias("total_sales")))
    if month is not None:
        def ym(df: DataFrame) -> DataFrame:
            return df.withColumn("year", F.year("transaction_date").cast("int")) \
                     .withColumn("month", F.month("transaction_date").cast("int"))
        months = ym(changed).select("year", "month").distinct()
        month.upsert(ym(sums).join(months, ["year", "month"]).groupBy("year", "month")
                     .agg(to_money(F.sum("day_sum")).alias("total_sales")))


def sales_stream(messages: DataFrame, checkpoint: str, daily: KeyedTable,
                 category: KeyedTable | None = None, day: KeyedTable | None = None,
                 month: KeyedTable | None = None, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Maintain the cumulative category table, day totals and calendar-month
    totals (all by sale time) from one stateful sum per (date, category)."""
    state = (decode_transactions(messages)
             .groupBy(F.to_date(sale_time()).alias("transaction_date"),
                      F.col("product_category").alias("category"))
             .agg(F.sum(cents("total_amount")).alias("day_sum")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        try:
            daily.upsert(changed)
            refresh_sales_tables(changed, daily, category, day, month)
            upkeep(daily, category, day, month)
        finally:
            changed.unpersist()

    return start(for_each_batch(state, handle, "update"), checkpoint, available_now, processing_time)


# Daily sums kept by a stateless query: each row remembers the last
# micro-batch added to it, so a replayed batch is not added twice.
BATCH_DAILY_SUMS_SCHEMA = T.StructType(list(DAILY_SUMS_SCHEMA.fields)
                                       + [T.StructField("last_batch", T.LongType())])


def batch_daily_sums(spark, checkpoint: str) -> KeyedTable:
    """The daily-sums state of a stateless sales query, kept beside its
    checkpoint: a fresh checkpoint starts from empty sums."""
    return KeyedTable(spark, f"{checkpoint}/daily_sums", BATCH_DAILY_SUMS_SCHEMA,
                      DAILY_SUMS_KEYS).create_if_absent()


def add_batch_to_daily_sums(tx: DataFrame, daily: KeyedTable, batch_id: int) -> DataFrame:
    """Add one micro-batch's sales to the daily sums, once per batch id.

    Returns the (date, category) pairs the batch touched.  Rows already
    carrying this batch id (a replay after a failure during the write) keep
    their sums.
    """
    delta = (tx.groupBy(F.to_date(sale_time()).alias("transaction_date"),
                        F.col("product_category").alias("category"))
             .agg(F.sum(cents("total_amount")).alias("_delta")))
    add_once(delta, daily, batch_id)
    return delta.select(*DAILY_SUMS_KEYS)


def add_once(delta: DataFrame, daily: KeyedTable, batch_id: int) -> None:
    """Add the ``_delta`` of each (date, category) to the daily sums, once per batch id."""
    stored = daily.read()
    merged = (delta.join(stored, DAILY_SUMS_KEYS, "left")
              .select(*DAILY_SUMS_KEYS,
                      F.when(F.col("last_batch") >= batch_id, F.col("day_sum"))
                      .otherwise(F.coalesce(F.col("day_sum"), F.lit(0)) + F.col("_delta"))
                      .alias("day_sum"),
                      F.lit(batch_id).cast("bigint").alias("last_batch")))
    daily.upsert(merged)
