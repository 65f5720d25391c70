"""Whole jobs: the topic into keyed tables, the index and the quarantine.

Each job reads the topic from the earliest offset with its fixed schema,
validates messages (rejected ones go to the quarantine), creates its tables
with their keys when absent (seeded from the stored tables of an earlier
run), upserts, and keeps progress in a checkpoint so a restart resumes.
Outputs live in a fresh folder under the session's checkpoint folder; each
job returns its main output read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.codec import transaction_line
from shopstream.operators.decode import decode_transactions as decode
from shopstream.operators.documents import export_documents as to_documents, index_changes
from shopstream.operators.history import PRODUCT_ATTRIBUTES, attribute_history
from shopstream.operators.latest import latest_transactions as latest_rows
from shopstream.operators.positions import committed_positions, end_positions, unconsumed
from shopstream.operators.repair import repair_messages
from shopstream.operators import sales
from shopstream.plans import batch
from shopstream.schema import ARRIVAL_ORDER, COLUMNS, KEYED_TABLES, REJECTED_SCHEMA, TOPIC
from shopstream.session import ensure_utc, run_folder
from shopstream.sinks.jdbc import create_table_sql
from shopstream.sinks.keyed_table import KeyedTable
from shopstream.sinks.statements import upsert_statements
from shopstream.sources.tables import read_table, single_file_glob, table_path
from shopstream.sources.topic import topic_file_stream
from shopstream.streaming.common import await_query
from shopstream.streaming.facts import fact_stream
from shopstream.streaming.fanout import fanout_stream, processed_messages
from shopstream.streaming.totals import DAILY_SUMS_KEYS, DAILY_SUMS_SCHEMA

SALES_GROUP = "sales-ingest"
# Files of a landed topic taken per micro-batch: bounds the work of each
# batch (a live topic is bounded with maxOffsetsPerTrigger instead).
FILES_PER_TRIGGER = 64


def topic_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic kept as ``tx_messages`` in ``tables_dir``, read as a stream."""
    return topic_file_stream(spark, single_file_glob(table_path(tables_dir, "tx_messages")),
                             max_files_per_trigger=FILES_PER_TRIGGER)


# --- tables seeded from the stored state of an earlier run ------------------

def _one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.dropDuplicates(keys)


def facts_table(spark: SparkSession, root: str, tables_dir: str | None) -> KeyedTable:
    schema, keys = KEYED_TABLES["transactions"]
    prior = None if tables_dir is None else _one_per_key(read_table(spark, tables_dir, "tx_facts"), keys)
    return KeyedTable(spark, f"{root}/transactions", schema, keys).create_if_absent(prior)


def index_table(spark: SparkSession, root: str, tables_dir: str | None) -> KeyedTable:
    schema, keys = KEYED_TABLES["index_transactions"]
    prior = None if tables_dir is None else _one_per_key(read_table(spark, tables_dir, "tx_documents"), keys)
    return KeyedTable(spark, f"{root}/index_transactions", schema, keys).create_if_absent(prior)


def category_table(spark: SparkSession, root: str, tables_dir: str | None) -> KeyedTable:
    schema, keys = KEYED_TABLES["sales_per_category"]
    table = KeyedTable(spark, f"{root}/sales_per_category", schema, keys)
    prior = None
    if tables_dir is not None:
        prior = (_one_per_key(read_table(spark, tables_dir, "prior_category_sales"), keys)
                 .withColumn("day_sales", F.lit(None).cast("double")))
    return table.create_if_absent(prior)


def day_table(spark: SparkSession, root: str, tables_dir: str | None) -> KeyedTable:
    schema, keys = KEYED_TABLES["sales_per_day"]
    prior = None if tables_dir is None else _one_per_key(read_table(spark, tables_dir, "prior_day_sales"), keys)
    return KeyedTable(spark, f"{root}/sales_per_day", schema, keys).create_if_absent(prior)


def month_table(spark: SparkSession, root: str, tables_dir: str | None) -> KeyedTable:
    schema, keys = KEYED_TABLES["sales_per_month"]
    prior = None if tables_dir is None else _one_per_key(read_table(spark, tables_dir, "prior_month_sales"), keys)
    return KeyedTable(spark, f"{root}/sales_per_month", schema, keys).create_if_absent(prior)


def daily_sums_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/daily_category_sums", DAILY_SUMS_SCHEMA, DAILY_SUMS_KEYS).create_if_absent()


def quarantine_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, REJECTED_SCHEMA, ["partition", "offset"])


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return quarantine_table(spark, path).read()


# --- batch upserts ----------------------------------------------------------

def upsert_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction table after upserting the latest version of each id."""
    table = facts_table(spark, run_folder(spark, "upsert_transactions"), tables_dir)
    table.upsert(batch.latest(spark, tables_dir))
    return table.read()


def upsert_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day-and-category table after upserting the cumulative totals."""
    table = category_table(spark, run_folder(spark, "upsert_category_sales"), tables_dir)
    table.upsert(sales.cumulative_category_sales(batch.accepted(spark, tables_dir)))
    return table.read()


def upsert_day_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day table after upserting the day totals."""
    table = day_table(spark, run_folder(spark, "upsert_day_sales"), tables_dir)
    table.upsert(sales.totals_per_day(batch.accepted(spark, tables_dir)))
    return table.read()


def upsert_month_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month table after upserting calendar-month totals, bound by column name."""
    table = month_table(spark, run_folder(spark, "upsert_month_sales"), tables_dir)
    table.upsert(sales.totals_per_month(batch.accepted(spark, tables_dir)))
    return table.read()


def upsert_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index after indexing the latest version of each transaction."""
    table = index_table(spark, run_folder(spark, "upsert_documents"), tables_dir)
    table.upsert(to_documents(batch.latest(spark, tables_dir), keep=ARRIVAL_ORDER))
    return table.read()


# --- streaming jobs -----------------------------------------------------------

def run_fact_job(spark: SparkSession, tables_dir: str, root: str, facts: bool, index: bool) -> None:
    await_query(fact_stream(
        topic_source(spark, tables_dir), f"{root}/_checkpoints/facts",
        facts=facts_table(spark, root, tables_dir) if facts else None,
        index=index_table(spark, root, tables_dir) if index else None,
        quarantine_path=f"{root}/rejected_messages",
        bulk_path=f"{root}/bulk_requests" if index else None))


def run_sales_job(spark: SparkSession, tables_dir: str, root: str,
                  category: bool, day: bool, month: bool) -> None:
    await_query(fanout_stream(
        topic_source(spark, tables_dir), f"{root}/_checkpoints/sales", f"{root}/rejected_messages",
        category=category_table(spark, root, tables_dir) if category else None,
        day=day_table(spark, root, tables_dir) if day else None,
        month=month_table(spark, root, tables_dir) if month else None))


def fact_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic to the keyed transaction table (rejected messages quarantined)."""
    ensure_utc(spark)
    root = run_folder(spark, "fact_table_job")
    run_fact_job(spark, tables_dir, root, facts=True, index=False)
    return facts_table(spark, root, tables_dir).read()


def search_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic to the search index: each id's latest transaction as a document."""
    ensure_utc(spark)
    root = run_folder(spark, "search_index_job")
    run_fact_job(spark, tables_dir, root, facts=False, index=True)
    return index_table(spark, root, tables_dir).read()


def category_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic to the stored day-and-category table of running category totals."""
    ensure_utc(spark)
    root = run_folder(spark, "category_sales_job")
    run_sales_job(spark, tables_dir, root, category=True, day=False, month=False)
    return category_table(spark, root, tables_dir).read()


def day_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic to the stored per-day sales table."""
    ensure_utc(spark)
    root = run_folder(spark, "day_sales_job")
    run_sales_job(spark, tables_dir, root, category=False, day=True, month=False)
    return day_table(spark, root, tables_dir).read()


def month_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic to the stored per-month sales table, keyed by year and month."""
    ensure_utc(spark)
    root = run_folder(spark, "month_sales_job")
    run_sales_job(spark, tables_dir, root, category=False, day=False, month=True)
    return month_table(spark, root, tables_dir).read()


def output_tables(spark: SparkSession, root: str, tables_dir: str | None = None) -> dict[str, KeyedTable]:
    """The six outputs of the complete job under ``root``."""
    return {
        "transactions": facts_table(spark, root, tables_dir),
        "sales_per_category": category_table(spark, root, tables_dir),
        "sales_per_day": day_table(spark, root, tables_dir),
        "sales_per_month": month_table(spark, root, tables_dir),
        "index_transactions": index_table(spark, root, tables_dir),
        "rejected_messages": quarantine_table(spark, f"{root}/rejected_messages").create_if_absent(),
    }


def fanout_outputs(spark: SparkSession, root: str, tables_dir: str | None = None) -> DataFrame:
    """Row count of every output of the complete job under ``root``."""
    counts = [table.read().agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("output"), "row_count")
              for name, table in output_tables(spark, root, tables_dir).items()]
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def start_job(messages: DataFrame, output: str, checkpoint: str | None = None, tables_dir: str | None = None,
              available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the complete job over a stream of messages (``sources.topic_stream``).

    One read of the topic feeds the transaction table, the index, the quarantine
    and the three sales tables, all under the folder ``output``, which
    ``fanout_outputs`` counts.  Progress is kept in ``checkpoint``, by default in
    ``output`` too: a later call with the same folders only takes new messages.
    New tables start from the stored ones in ``tables_dir``, if given.  The job
    stops at the end of the topic, or without ``available_now`` runs on, every
    ``processing_time`` (such as ``"1 minute"``).
    """
    spark = messages.sparkSession
    ensure_utc(spark)
    return fanout_stream(
        messages, checkpoint or f"{output}/_checkpoint", f"{output}/rejected_messages",
        facts=facts_table(spark, output, tables_dir), index=index_table(spark, output, tables_dir),
        category=category_table(spark, output, tables_dir), day=day_table(spark, output, tables_dir),
        month=month_table(spark, output, tables_dir), available_now=available_now, processing_time=processing_time)


def run_once(messages: DataFrame, output: str, tables_dir: str | None = None) -> DataFrame:
    """One scheduled run of the complete job: process what is new in ``messages`` since the
    last run with the same ``output``, then stop.

    Returns one row: ``new_messages`` (rejected and skipped ones included) and the
    number of rows that each output then has.
    """
    spark, checkpoint = messages.sparkSession, f"{output}/_checkpoint"
    before = processed_messages(spark, checkpoint)
    await_query(start_job(messages, output, checkpoint, tables_dir))
    counts = {row["output"]: row["row_count"] for row in fanout_outputs(spark, output, tables_dir).collect()}
    new = processed_messages(spark, checkpoint) - before
    return spark.createDataFrame([(new, *counts.values())], ", ".join(f"{name} long" for name in ["new_messages", *counts]))


def compact_outputs(spark: SparkSession, output: str) -> DataFrame:
    """Regular upkeep of the complete job's outputs: each folded into one clean copy.

    Returns for each output the rows that a reader gets and those in its files.  The files
    differ while folders of earlier processes remain, which ``KeyedTable.compact`` names.
    """
    rows = []
    for name, table in output_tables(spark, output).items():
        table.compact()
        rows.append((name, table.read().count(), table.stored_rows()))
    return spark.createDataFrame(rows, "output string, row_count long, stored_rows long")


def drop_unmatched_documents(spark: SparkSession, output: str) -> None:
    """Delete the documents of the index that have no row in the transaction table."""
    ids = facts_table(spark, output, None).read().select(F.col("transaction_id").alias("doc_id"))
    index = index_table(spark, output, None)
    index.upsert(index.read().join(ids, "doc_id", "left_anti"), delete=F.lit(True))


def run_fanout(spark: SparkSession, tables_dir: str, root: str, checkpoint: str) -> None:
    await_query(start_job(topic_source(spark, tables_dir), root, checkpoint, tables_dir))


def fanout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete job; returns the row count of each output."""
    ensure_utc(spark)
    root = run_folder(spark, "fanout_job")
    run_fanout(spark, tables_dir, root, f"{root}/_checkpoints/run1")
    return fanout_outputs(spark, root, tables_dir)


def replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the complete job, then reprocess the whole topic with a fresh
    checkpoint onto the same outputs; returns the row counts after both."""
    ensure_utc(spark)
    root = run_folder(spark, "replay_job")
    run_fanout(spark, tables_dir, root, f"{root}/_checkpoints/run1")
    run_fanout(spark, tables_dir, root, f"{root}/_checkpoints/run2")
    return fanout_outputs(spark, root, tables_dir)


def resume_job(spark: SparkSession, tables_dir: str, group_id: str = SALES_GROUP) -> DataFrame:
    """Load only what consumer group ``group_id`` has not consumed yet into the
    transaction table, then commit the new end positions."""
    ensure_utc(spark)
    root = run_folder(spark, "resume_job")
    offsets = read_table(spark, tables_dir, "consumer_offsets")
    positions = committed_positions(offsets, group_id, TOPIC)
    pending = unconsumed(batch.messages(spark, tables_dir), positions)
    table = facts_table(spark, root, tables_dir)
    table.upsert(latest_rows(decode(pending)))
    commits = KeyedTable(spark, f"{root}/consumer_offsets", offsets.schema,
                         ["group_id", "topic", "partition"]).create_if_absent(
        offsets.dropDuplicates(["group_id", "topic", "partition"]))
    commits.upsert(end_positions(pending).select(
        F.lit(group_id).alias("group_id"), F.lit(TOPIC).alias("topic"), "partition",
        "committed_offset", F.current_timestamp().alias("committed_at")))
    return table.read()


def text_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted transaction as one readable text line, overwriting the
    output folder; returns (partition, offset, line)."""
    root = run_folder(spark, "text_export_job")
    lines = batch.accepted(spark, tables_dir).select("partition", "offset", transaction_line().alias("line"))
    lines.select("line").write.mode("overwrite").text(f"{root}/transactions_text")
    return lines


def print_line(row: Row) -> None:
    print(row["line"], flush=True)


def console_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print every decoded transaction as it arrives, on the console of the
    executor that decodes it; returns the decoded rows."""
    ensure_utc(spark)
    root = run_folder(spark, "console_job")
    query = (decode(topic_source(spark, tables_dir)).select(transaction_line().alias("line"))
             .writeStream.foreach(print_line).option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    await_query(query)
    return batch.accepted(spark, tables_dir)


def product_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product table with history: the name, category, brand and price that each
    product carried, and from when to when; written and read back."""
    path = f"{run_folder(spark, 'product_history_job')}/product_history"
    history = attribute_history(batch.accepted(spark, tables_dir), "product_id", PRODUCT_ATTRIBUTES)
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def relational_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest transactions staged for a relational database out of reach.

    Writes the statement that creates the table to ``create_table``, and each row with
    the statement that upserts it to ``transactions``; returns the staged rows.
    """
    root = run_folder(spark, "relational_load_job")
    schema, keys = KEYED_TABLES["transactions"]
    spark.createDataFrame([(create_table_sql("transactions", schema, keys) + ";",)], "statement string").write.text(f"{root}/create_table")
    staged = upsert_statements(batch.latest(spark, tables_dir).select(*COLUMNS), "transactions", keys)
    staged.write.parquet(f"{root}/transactions")
    return spark.read.schema(staged.schema).parquet(f"{root}/transactions")


def redrive_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the topic, then recover what can be repaired of the quarantine; returns
    every quarantined message and what became of it."""
    ensure_utc(spark)
    root = run_folder(spark, "redrive_quarantine_job")
    facts = facts_table(spark, root, tables_dir)
    facts.upsert(batch.latest(spark, tables_dir))
    rejected = quarantine_table(spark, f"{root}/rejected_messages").create_if_absent()
    rejected.upsert(batch.rejected(spark, tables_dir))
    return redrive(rejected, facts, f"{root}/redriven").drop("message_ts")


def redrive(quarantine: KeyedTable, facts: KeyedTable, report_path: str) -> DataFrame:
    """Repair the quarantined messages and load the recovered transactions.

    They enter ``facts`` at their place in the order of arrival, so none replaces a
    version that arrived later, and leave the quarantine afterwards: a run that
    breaks off can be repeated.  The outcome of each message is written to
    ``report_path`` and returned.
    """
    outcome = repair_messages(quarantine.read())
    outcome.write.parquet(report_path)
    written = facts.spark.read.schema(outcome.schema).parquet(report_path)
    recovered = written.where("recovered")
    facts.upsert(latest_rows(recovered))
    quarantine.upsert(quarantine.read().join(recovered, ["partition", "offset"], "left_semi"), delete=F.lit(True))
    return written


def sync_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the search index in line with the transaction table; returns the changes."""
    ensure_utc(spark)
    root = run_folder(spark, "sync_index_job")
    index = index_table(spark, root, tables_dir)
    return sync_index(read_table(spark, tables_dir, "tx_facts"), index, f"{root}/changes")


def sync_index(facts: DataFrame, index: KeyedTable, changes_path: str) -> DataFrame:
    """Write what differs between the transactions ``facts`` and the index to
    ``changes_path``, apply it to the index, and return it."""
    changes = index_changes(facts, index.read())
    changes.write.parquet(changes_path)
    written = facts.sparkSession.read.schema(changes.schema).parquet(changes_path)
    index.upsert(written, delete=F.col("action") == "delete")
    return written
