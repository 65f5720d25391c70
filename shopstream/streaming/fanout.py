"""The complete deployed job as one streaming query.

One read of the topic feeds every output.  Each micro-batch is decoded once
and persisted; its rejected messages go to the quarantine, the latest
version of each id is upserted into the transaction table and the index,
and its sales are added to the daily sums (once per batch id) from which the
cumulative category, day and month tables are refreshed for the pairs the
batch touched.  The daily sums live beside the checkpoint: they are the
query's state, so a fresh checkpoint recomputes every total from the topic.
So does the number of messages of each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators.decode import REJECTED, accepted_transactions, classify_messages, rejected_messages
from shopstream.operators.documents import export_documents
from shopstream.operators.latest import latest_transactions
from shopstream.schema import ARRIVAL_ORDER
from shopstream.sinks.keyed_table import KeyedTable
from shopstream.streaming.common import BATCH_COLUMN, for_each_batch, quarantine, start, upkeep
from shopstream.streaming.totals import add_batch_to_daily_sums, batch_daily_sums, refresh_sales_tables


BATCHES_SCHEMA = T.StructType([T.StructField(BATCH_COLUMN, T.LongType()), T.StructField("messages", T.LongType())])


def batches(spark: SparkSession, checkpoint: str) -> KeyedTable:
    """The micro-batches that the job with this checkpoint has processed, with their numbers of messages."""
    return KeyedTable(spark, f"{checkpoint}/batches", BATCHES_SCHEMA, [BATCH_COLUMN]).create_if_absent()


def processed_messages(spark: SparkSession, checkpoint: str) -> int:
    """Messages that the job with this checkpoint has processed, rejected and skipped ones included."""
    return batches(spark, checkpoint).read().agg(F.sum("messages")).first()[0] or 0


def classify_for_outputs(messages: DataFrame) -> DataFrame:
    """``classify_messages`` with the text of rejected messages only: no output takes that of
    others, which would fill most of the memory that a persisted micro-batch needs."""
    classified = classify_messages(messages)
    return classified.withColumn("value_text", F.when(F.col("status") == REJECTED, F.col("value_text")))


def fanout_stream(messages: DataFrame, checkpoint: str, quarantine_path: str, facts: KeyedTable | None = None,
                  index: KeyedTable | None = None, category: KeyedTable | None = None,
                  day: KeyedTable | None = None, month: KeyedTable | None = None,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run the job over ``messages`` with its progress in ``checkpoint``, for the tables given."""
    classified = classify_for_outputs(messages)
    spark = messages.sparkSession
    daily, counts = batch_daily_sums(spark, checkpoint), batches(spark, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            counts.upsert(batch.agg(F.count("*").alias("messages")).withColumn(BATCH_COLUMN, F.lit(batch_id)))
            quarantine(rejected_messages(batch), quarantine_path)
            accepted = accepted_transactions(batch)
            latest = latest_transactions(accepted).persist()
            try:
                if facts is not None:
                    facts.upsert(latest)
                if index is not None:
                    index.upsert(export_documents(latest, keep=ARRIVAL_ORDER))
            finally:
                latest.unpersist()
            if category is None and day is None and month is None:
                return
            touched = add_batch_to_daily_sums(accepted, daily, batch_id).persist()
            try:
                refresh_sales_tables(touched, daily, category, day, month)
            finally:
                touched.unpersist()
        finally:
            batch.unpersist()
            upkeep(counts, daily, category, day, month)

    return start(for_each_batch(classified, handle), checkpoint, available_now, processing_time)
