"""Per-record running totals on a stream: each message's category total so far.

Totals follow the order of arrival in the topic, however the stream is split into
micro-batches.  Accepted amounts are kept beside the checkpoint, by week, with one sum for
each category and time slice; the slices of a week are folded into one sum for each
category too.  A micro-batch computes the totals from the slice of its earliest message
on, per category: those of its own messages, and those emitted before that a message
out of order has changed.  Of what came earlier it reads that week's slices and the
sums of the weeks before, so its cost doesn't grow with the number of micro-batches.

The window over slices is the one of the batch operator, so a category that holds a
third of the messages is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.money import cents, to_money
from shopstream.operators.decode import decode_transactions
from shopstream.operators.sales import RUNNING_SLICE_SECONDS, running_sums
from shopstream.schema import ARRIVAL_ORDER
from shopstream.sinks.folders import numbered
from shopstream.sinks.keyed_table import KeyedTable
from shopstream.streaming.common import BATCH_COLUMN, for_each_batch, start, upkeep, write_batch_partition
from shopstream.streaming.totals import add_once, batch_daily_sums

OUTPUT_SCHEMA = "partition int, offset bigint, category string, running_total double"
AMOUNTS_SCHEMA = f"category string, total_amount double, message_ts timestamp, partition int, offset bigint, slice bigint, week int, {BATCH_COLUMN} bigint"
SLICES_SCHEMA = f"category string, slice bigint, amount decimal(38,2), week int, {BATCH_COLUMN} bigint"


def _since_week(spark: SparkSession, path: str, schema: str, week: int) -> DataFrame:
    """The rows of the folder's partitions from ``week`` on; others aren't even listed."""
    folders = [f"{path}/week={number}" for number in numbered(spark, path, "week") if number >= week]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def _emitted(spark: SparkSession, output_path: str) -> KeyedTable:
    return KeyedTable(spark, output_path, T.StructType.fromDDL(OUTPUT_SCHEMA), ["partition", "offset"])


def running_category_stream(messages: DataFrame, output_path: str, checkpoint: str,
                            available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Emit, for every accepted message, its category's running total."""
    spark = messages.sparkSession
    emitted = _emitted(spark, output_path).create_if_absent()
    tx = decode_transactions(messages).select(F.col("product_category").alias("category"), "total_amount", *ARRIVAL_ORDER)
    time_slice = F.coalesce(F.floor(F.unix_seconds("message_ts") / RUNNING_SLICE_SECONDS), F.lit(0))
    tx = tx.withColumn("slice", time_slice).withColumn("week", F.coalesce(F.unix_date(F.trunc("message_ts", "week")), F.lit(0)))
    weeks = batch_daily_sums(spark, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # by ranges, a task writes few weeks, and a week with many messages still gets many tasks
        write_batch_partition(batch.persist().repartitionByRange("week", *ARRIVAL_ORDER), f"{checkpoint}/amounts", batch_id, "week")
        slices = batch.groupBy("category", "slice", "week").agg(F.sum(cents("total_amount")).cast("decimal(38,2)").alias("amount")).persist()
        try:
            write_batch_partition(slices.repartitionByRange("week", "slice", "category"), f"{checkpoint}/slices", batch_id, "week")
            add_once(slices.groupBy(F.date_from_unix_date("week").alias("transaction_date"), "category").agg(F.sum("amount").alias("_delta")), weeks, batch_id)
            since = slices.groupBy("category").agg(F.min("slice").alias("since"), F.min("week").alias("since_week"))
            first_week = since.agg(F.min("since_week")).first()[0]
            if first_week is None:  # no accepted message
                return
            amounts, sums = (_since_week(spark, f"{checkpoint}/{name}", schema, first_week) for name, schema in [("amounts", AMOUNTS_SCHEMA), ("slices", SLICES_SCHEMA)])
            same_week = sums.join(since, "category").where((F.col("week") == F.col("since_week")) & (F.col("slice") < F.col("since"))).select("category", "amount")
            earlier_weeks = weeks.read().join(since, "category").where(F.unix_date("transaction_date") < F.col("since_week")).select("category", "day_sum")
            nothing = since.select("category", F.lit(0))
            before = same_week.union(earlier_weeks).union(nothing).groupBy("category").agg(F.sum("amount").alias("before"))
            changed = amounts.join(since, "category").where(F.col("slice") >= F.col("since"))
            totals = running_sums(changed, [F.col("category")], ["category"]).join(before, "category")
            emitted.upsert(totals.withColumn("running_total", to_money(F.col("before") + F.col("running_sum"))))
        finally:
            slices.unpersist()
            batch.unpersist()
            upkeep(weeks)

    return start(for_each_batch(tx, handle), checkpoint, available_now, processing_time)


def read_emitted(spark: SparkSession, output_path: str) -> DataFrame:
    """The latest total emitted for every message."""
    return _emitted(spark, output_path).read()
