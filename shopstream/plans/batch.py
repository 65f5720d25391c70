"""Read-only queries over the topic, the index and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.dates import sale_date, sale_time
from shopstream.operators import documents as docs_ops
from shopstream.operators import quality, reports, sales
from shopstream.operators.decode import accepted_transactions, classify_messages, rejected_messages as quarantine_rows
from shopstream.operators.latest import latest_transactions as latest_rows, transaction_versions as version_audit
from shopstream.schema import KEYED_TABLES, REJECTED_SCHEMA, TOPIC
from shopstream.session import ensure_utc, run_folder
from shopstream.sinks.keyed_table import KeyedTable
from shopstream.sources.tables import read_table
from shopstream.sources.topic import read_topic_table


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_topic_table(spark, tables_dir)


def accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_transactions(classify_messages(messages(spark, tables_dir)))


def rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_rows(classify_messages(messages(spark, tables_dir)))


def latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_rows(accepted(spark, tables_dir))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "tx_documents").select("doc_id", "source")


# --- topic and decoding ---------------------------------------------------

def scan_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the topic from the earliest offset, as raw text."""
    return messages(spark, tables_dir)


def decode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, checked transactions: one row per accepted message."""
    return accepted(spark, tables_dir)


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: every message that fails decoding, with the failed check,
    written to its own table and read back."""
    path = f"{run_folder(spark, 'rejected_messages')}/rejected_messages"
    rejected(spark, tables_dir).write.parquet(path)
    return spark.read.schema(REJECTED_SCHEMA).parquet(path)


def latest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last accepted version of each transaction id in arrival order."""
    return latest(spark, tables_dir)


def transaction_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of ids with repeated messages: messages, versions, first and last arrival."""
    return version_audit(accepted(spark, tables_dir))


def reject_rate_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest quality per UTC day of message time."""
    return quality.reject_rate_per_day(classify_messages(messages(spark, tables_dir)))


def lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late sales arrive per category: approximate delay quantiles."""
    return quality.lateness_quantiles(accepted(spark, tables_dir))


def lateness_share_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's messages that arrive over 24 hours after their transaction."""
    return quality.lateness_share_per_day(accepted(spark, tables_dir))


def amount_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose total isn't their price times their quantity."""
    return quality.amount_mismatches(latest(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages each consumer group has still to read, per partition."""
    offsets = read_table(spark, tables_dir, "consumer_offsets")
    return quality.consumer_lag(messages(spark, tables_dir).select("partition", "offset"), offsets, TOPIC)


def approx_daily_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct customers per sale date."""
    return quality.approx_distinct_customers(accepted(spark, tables_dir), sale_date())


# --- sales totals over the stream (every accepted message counts) ----------

def category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per product category."""
    return sales.category_totals(accepted(spark, tables_dir))


def cumulative_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and sale date: the day's sales and the running total."""
    return sales.cumulative_category_sales(accepted(spark, tables_dir)).select(
        "transaction_date", "category", "day_sales", "total_sales")


def cumulative_category_sales_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cumulative category table dated by message arrival."""
    return sales.cumulative_category_sales(accepted(spark, tables_dir), F.col("message_ts")).select(
        "transaction_date", "category", "day_sales", "total_sales")


def sales_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per UTC day of sale time."""
    return sales.totals_per_day(accepted(spark, tables_dir))


def sales_per_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and transaction count per sale day and currency code."""
    return sales.totals_per_day_and_currency(accepted(spark, tables_dir))


def sales_per_arrival_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per UTC day of message arrival."""
    return sales.totals_per_day(accepted(spark, tables_dir), F.col("message_ts"))


def sales_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per calendar (year, month) of sale time."""
    return sales.totals_per_month(accepted(spark, tables_dir))


def sales_per_arrival_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per calendar (year, month) of message arrival."""
    return sales.totals_per_month(accepted(spark, tables_dir), F.col("message_ts"))


def sales_per_month_of_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per month number across years, labelled with the first-arriving year."""
    return sales.totals_per_month_of_year(accepted(spark, tables_dir))


def sales_per_month_of_year_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-number totals across years, by month number of arrival time."""
    return sales.totals_per_month_of_year(accepted(spark, tables_dir), F.col("message_ts"))


def running_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each accepted message: its category's total so far."""
    return sales.running_totals(accepted(spark, tables_dir), [F.col("product_category")], ["category"])


def running_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each accepted message: its sale day's total so far."""
    return sales.running_totals(accepted(spark, tables_dir), [sale_date()], ["transaction_date"])


def running_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each accepted message: its sale month's total so far."""
    t = sale_time()
    return sales.running_totals(accepted(spark, tables_dir),
                                [F.year(t).cast("int"), F.month(t).cast("int")], ["year", "month"])


# --- totals counting each transaction once ---------------------------------

def dedup_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category totals over the latest version of each transaction."""
    return sales.category_totals(latest(spark, tables_dir))


def dedup_sales_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day totals over the latest version of each transaction."""
    return sales.totals_per_day(latest(spark, tables_dir))


def dedup_sales_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-month totals over the latest version of each transaction."""
    return sales.totals_per_month(latest(spark, tables_dir))


def duplicate_sales_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much repeated and corrected messages inflate category totals."""
    return quality.duplicate_sales_impact(accepted(spark, tables_dir))


# --- reports -----------------------------------------------------------------

def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, how many bought again in each later month."""
    return reports.customer_retention(latest(spark, tables_dir))


def top_products_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling products of each calendar month."""
    return reports.top_products_per_month(latest(spark, tables_dir))


def month_close_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's sales as of its close and now, and the change since."""
    return reports.month_close_restatement(accepted(spark, tables_dir))


# --- reconciliation of stored tables ---------------------------------------

def reconcile_day_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose stored total disagrees with the recomputed one."""
    stored = read_table(spark, tables_dir, "prior_day_sales")
    return quality.reconcile(stored, sales_per_day(spark, tables_dir), ["transaction_date"])


def reconcile_month_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months whose stored total disagrees; rows stored with year and month
    swapped show up as stored-only."""
    stored = read_table(spark, tables_dir, "prior_month_sales")
    return quality.reconcile(stored, sales_per_month(spark, tables_dir), ["year", "month"])


def reconcile_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(date, category) pairs whose stored running total disagrees."""
    stored = read_table(spark, tables_dir, "prior_category_sales")
    return quality.reconcile(stored, cumulative_category_sales(spark, tables_dir),
                             ["transaction_date", "category"])


# --- the document index ----------------------------------------------------

def export_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of each transaction as a JSON search document."""
    return docs_ops.export_documents(latest(spark, tables_dir))


def documents_to_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search index read back into typed transactions."""
    return docs_ops.documents_to_transactions(documents(spark, tables_dir))


def document_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field types of the index, inferred from every document."""
    return docs_ops.document_schema(documents(spark, tables_dir))


def _write_index(spark: SparkSession, name: str, docs: DataFrame) -> DataFrame:
    schema, keys = KEYED_TABLES["index_transactions"]
    index = KeyedTable(spark, f"{run_folder(spark, name)}/{name}", schema, keys)
    return index.create_if_absent(docs).read()


def reindex_readable_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index copy ``transaction_part1`` with transactionDate as readable text,
    written under the same ids and read back."""
    return _write_index(spark, "transaction_part1",
                        docs_ops.reindex_readable_date(documents(spark, tables_dir)))


def reindex_iso_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index copy ``transaction_part2`` with transactionDate as ISO text to the
    second, written under the same ids and read back."""
    return _write_index(spark, "transaction_part2",
                        docs_ops.reindex_iso_date(documents(spark, tables_dir)))


def search_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match-all search: first page of ten documents and the hit count."""
    return docs_ops.search_all(documents(spark, tables_dir))


def index_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and sales per category of the index."""
    return docs_ops.index_category_counts(documents(spark, tables_dir))


def index_daily_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and sales per UTC day of transaction time in the index."""
    return docs_ops.index_daily_histogram(documents(spark, tables_dir))

