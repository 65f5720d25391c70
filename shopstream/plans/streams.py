"""Streaming queries over the topic, each run to the end of the available
messages with its own checkpoint; each returns its sink read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions.dates import sale_date, sale_time
from shopstream.plans.jobs import (category_table, daily_sums_table, facts_table, index_table,
                                   read_quarantine, topic_source)
from shopstream.schema import TRANSACTION_SCHEMA
from shopstream.session import ensure_utc, run_folder
from shopstream.sinks.keyed_table import KeyedTable
from shopstream.streaming.common import BATCH_COLUMN, await_query
from shopstream.streaming.facts import fact_stream
from shopstream.streaming.final_days import final_days, final_days_stream
from shopstream.streaming.ingest import ingest_with_quarantine
from shopstream.streaming.running import read_emitted, running_category_stream
from shopstream.streaming.totals import keyed_totals_stream, month_of_year_stream, sales_stream

ACCEPTED_SCHEMA = T.StructType(list(TRANSACTION_SCHEMA.fields) + [
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("message_ts", T.TimestampType()), T.StructField(BATCH_COLUMN, T.LongType())])


def _root(spark: SparkSession, name: str) -> str:
    ensure_utc(spark)
    return run_folder(spark, name)


def stream_ingest_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded transactions of the stream; bad messages went to the quarantine."""
    root = _root(spark, "stream_ingest_with_quarantine")
    await_query(ingest_with_quarantine(topic_source(spark, tables_dir), f"{root}/transactions",
                                  f"{root}/rejected_messages", f"{root}/_checkpoint"))
    return spark.read.schema(ACCEPTED_SCHEMA).parquet(f"{root}/transactions").drop(BATCH_COLUMN)


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine output of the streaming ingest."""
    root = _root(spark, "stream_quarantine")
    await_query(ingest_with_quarantine(topic_source(spark, tables_dir), f"{root}/transactions",
                                  f"{root}/rejected_messages", f"{root}/_checkpoint"))
    return read_quarantine(spark, f"{root}/rejected_messages")


def stream_fact_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction table after upserting each micro-batch's latest versions."""
    root = _root(spark, "stream_fact_upsert")
    table = facts_table(spark, root, tables_dir)
    await_query(fact_stream(topic_source(spark, tables_dir), f"{root}/_checkpoint", facts=table,
                       quarantine_path=f"{root}/rejected_messages"))
    return table.read()


def stream_index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index after writing each micro-batch's latest versions as documents."""
    root = _root(spark, "stream_index_documents")
    table = index_table(spark, root, tables_dir)
    await_query(fact_stream(topic_source(spark, tables_dir), f"{root}/_checkpoint", index=table,
                       quarantine_path=f"{root}/rejected_messages"))
    return table.read()


def _totals(spark: SparkSession, tables_dir: str, name: str, keys, schema: T.StructType,
            key_names: list[str]) -> DataFrame:
    root = _root(spark, name)
    table = KeyedTable(spark, f"{root}/{name}", schema, key_names).create_if_absent()
    await_query(keyed_totals_stream(topic_source(spark, tables_dir), keys, table, f"{root}/_checkpoint"))
    return table.read()


def stream_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbounded category totals, updated per micro-batch for changed categories."""
    schema = T.StructType([T.StructField("category", T.StringType()),
                           T.StructField("total_sales", T.DoubleType())])
    return _totals(spark, tables_dir, "stream_category_totals",
                   [F.col("product_category").alias("category")], schema, ["category"])


def stream_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming day totals by sale date."""
    schema = T.StructType([T.StructField("transaction_date", T.DateType()),
                           T.StructField("total_sales", T.DoubleType())])
    return _totals(spark, tables_dir, "stream_day_totals",
                   [sale_date().alias("transaction_date")], schema, ["transaction_date"])


def stream_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming calendar-month totals of sale time."""
    schema = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
                           T.StructField("total_sales", T.DoubleType())])
    t = sale_time()
    return _totals(spark, tables_dir, "stream_month_totals",
                   [F.year(t).cast("int").alias("year"), F.month(t).cast("int").alias("month")],
                   schema, ["year", "month"])


def stream_month_of_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming month-number totals across years, labelled with the first-arriving year."""
    root = _root(spark, "stream_month_of_year_totals")
    schema = T.StructType([T.StructField("first_year", T.IntegerType()),
                           T.StructField("month", T.IntegerType()),
                           T.StructField("total_sales", T.DoubleType())])
    table = KeyedTable(spark, f"{root}/month_of_year", schema, ["month"]).create_if_absent()
    await_query(month_of_year_stream(topic_source(spark, tables_dir), table, f"{root}/_checkpoint"))
    return table.read()


def stream_cumulative_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cumulative day-and-category table maintained from the stream."""
    root = _root(spark, "stream_cumulative_category_sales")
    table = category_table(spark, root, None)
    await_query(sales_stream(topic_source(spark, tables_dir), f"{root}/_checkpoint",
                        daily_sums_table(spark, root), category=table))
    return table.read().select("transaction_date", "category", "day_sales", "total_sales")


def stream_final_day_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale day's total, published once, 24 hours after the day's end."""
    root = _root(spark, "stream_final_day_sales")
    await_query(final_days_stream(topic_source(spark, tables_dir), root, f"{root}/_checkpoint"))
    return final_days(spark, root).read().drop(BATCH_COLUMN)


def stream_running_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every emitted per-message category total of the stream."""
    root = _root(spark, "stream_running_category_totals")
    await_query(running_category_stream(topic_source(spark, tables_dir), f"{root}/emitted",
                                   f"{root}/_checkpoint"))
    return read_emitted(spark, f"{root}/emitted")

