"""Day totals that are published once, for readers that can't take updates.

A sale day closes some time after its end.  Messages that arrive by then count;
later ones go to an output of their own.  A day is published when the stream has
passed its closing time, and its sums are forgotten with the next micro-batch.

The topic is read in order of arrival, so what counts doesn't depend on how it is
split.  The sums are kept beside the checkpoint, apart for each micro-batch, and every
write replaces what an earlier attempt of the same micro-batch wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.dates import sale_date
from shopstream.functions.money import cents, to_money
from shopstream.operators.decode import accepted_transactions, classify_messages, rejected_messages
from shopstream.sinks.keyed_table import KeyedTable
from shopstream.streaming.common import BATCH_COLUMN, for_each_batch, quarantine, start, upkeep, write_batch_partition

DAY, BATCH = T.StructField("transaction_date", T.DateType()), T.StructField(BATCH_COLUMN, T.LongType())
MESSAGES = T.StructField("messages", T.LongType())
OPEN_SCHEMA = T.StructType([DAY, BATCH, T.StructField("amount", T.DecimalType(38, 2)), MESSAGES])
REACHED_SCHEMA = T.StructType([BATCH, T.StructField("message_ts", T.TimestampType())])
FINAL_SCHEMA = T.StructType([DAY, T.StructField("total_sales", T.DoubleType()), MESSAGES, BATCH])


def final_days(spark: SparkSession, output: str) -> KeyedTable:
    """The published days, each with the micro-batch that published it."""
    return KeyedTable(spark, f"{output}/final_day_sales", FINAL_SCHEMA, ["transaction_date"]).create_if_absent()


def final_days_stream(messages: DataFrame, output: str, checkpoint: str, lateness: str = "24 hours",
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Publish each sale day's total ``lateness`` after its end.

    Under ``output``: ``final_day_sales``, ``late_messages`` (by micro-batch) and
    ``rejected_messages``.
    """
    spark = messages.sparkSession
    published = final_days(spark, output)
    waiting = KeyedTable(spark, f"{checkpoint}/open_days", OPEN_SCHEMA, ["transaction_date", BATCH_COLUMN]).create_if_absent()
    reached = KeyedTable(spark, f"{checkpoint}/reached", REACHED_SCHEMA, [BATCH_COLUMN]).create_if_absent()
    closing = F.date_add("transaction_date", 1).cast("timestamp") + F.expr(f"INTERVAL {lateness}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            quarantine(rejected_messages(batch), f"{output}/rejected_messages")
            accepted = accepted_transactions(batch).withColumn("sale_date", sale_date())
            closed = published.read().where(F.col(BATCH_COLUMN) < batch_id).select(F.col("transaction_date").alias("sale_date"), F.lit(True).alias("closed"))
            placed = accepted.join(closed, "sale_date", "left")
            in_time = F.col("closed").isNull() & (F.col("message_ts") <= F.date_add("sale_date", 1).cast("timestamp") + F.expr(f"INTERVAL {lateness}"))
            write_batch_partition(placed.where(~in_time).drop("sale_date", "closed"), f"{output}/late_messages", batch_id)
            waiting.upsert(placed.where(in_time).groupBy(F.col("sale_date").alias("transaction_date"))
                           .agg(F.sum(cents("total_amount")).alias("amount"), F.count("*").alias("messages")).withColumn(BATCH_COLUMN, F.lit(batch_id)))
            reached.upsert(accepted.agg(F.max("message_ts").alias("message_ts")).withColumn(BATCH_COLUMN, F.lit(batch_id)))
        finally:
            batch.unpersist()

        latest = reached.read().agg(F.max("message_ts")).first()[0]
        sums = waiting.read().join(closed, F.col("transaction_date") == F.col("sale_date"), "left").where(closing < F.lit(latest))
        published.upsert(sums.where("closed IS NULL").groupBy("transaction_date")
                         .agg(to_money(F.sum("amount")).alias("total_sales"), F.sum("messages").alias("messages")).withColumn(BATCH_COLUMN, F.lit(batch_id)))
        waiting.upsert(sums.where("closed"), delete=F.lit(True))
        upkeep(waiting, reached, published)

    return start(for_each_batch(classify_messages(messages), handle), checkpoint, available_now, processing_time)
