"""Streaming queries: any split into micro-batches, restarts and replays give
the batch result."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from golden import golden_records
from messages import payload, record, records_df
from shopstream.operators import sales
from shopstream.operators.decode import decode_transactions
from shopstream.operators.latest import latest_transactions
from shopstream.plans.jobs import day_table, fanout_outputs, start_job
from shopstream.schema import KEYED_TABLES
from shopstream.session import ensure_utc
from shopstream.sinks.keyed_table import KeyedTable
from shopstream.sources.topic import messages_from_records, topic_file_stream
from shopstream.streaming.facts import fact_stream
from shopstream.streaming.ingest import ingest_with_quarantine
from shopstream.streaming.running import read_emitted, running_category_stream
from shopstream.streaming.totals import (DAILY_SUMS_KEYS, DAILY_SUMS_SCHEMA, keyed_totals_stream,
                                         month_of_year_stream, sales_stream)

TOTALS = T.StructType([T.StructField("category", T.StringType()), T.StructField("total_sales", T.DoubleType())])
BAD = [record(b"null", 8), record(b"{broken", 9), record(payload(couponCode="x"), 10)]


def land(spark, folder, rows):
    """Append one file of records to a landing folder (one micro-batch each)."""
    records_df(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def source(spark, folder):
    return topic_file_stream(spark, folder, max_files_per_trigger=1)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def batch_tx(spark, rows):
    return decode_transactions(messages_from_records(records_df(spark, rows)))


def as_set(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture
def landing(spark, scratch_dir):
    ensure_utc(spark)
    folder = os.path.join(scratch_dir, "landing")
    records = golden_records() + BAD
    for part in (records[0:3], records[3:4], records[4:8], records[8:]):
        land(spark, folder, part)
    return folder, records


def test_category_totals_over_micro_batches(spark, scratch_dir, landing):
    folder, records = landing
    table = KeyedTable(spark, os.path.join(scratch_dir, "totals"), TOTALS, ["category"]).create_if_absent()
    run(keyed_totals_stream(source(spark, folder), [F.col("product_category").alias("category")],
                            table, os.path.join(scratch_dir, "ckpt")))
    assert as_set(table.read(), "category", "total_sales") == [
        ("electronic", 118.5), ("fashion", 61.75), ("grocery", 2.0)]


def test_restart_from_checkpoint(spark, scratch_dir):
    ensure_utc(spark)
    folder, ckpt = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "ckpt")
    table = KeyedTable(spark, os.path.join(scratch_dir, "totals"), TOTALS, ["category"]).create_if_absent()
    keys = [F.col("product_category").alias("category")]
    land(spark, folder, golden_records(range(0, 4)))
    run(keyed_totals_stream(source(spark, folder), keys, table, ckpt))
    assert as_set(table.read(), "category", "total_sales") == [
        ("electronic", 110.5), ("fashion", 20.25), ("grocery", 4.0)]
    land(spark, folder, golden_records(range(4, 8)))
    run(keyed_totals_stream(source(spark, folder), keys, table, ckpt))
    assert as_set(table.read(), "category", "total_sales") == [
        ("electronic", 118.5), ("fashion", 61.75), ("grocery", 2.0)]


def test_replay_with_fresh_checkpoint_changes_nothing(spark, scratch_dir, landing):
    folder, _ = landing
    table = KeyedTable(spark, os.path.join(scratch_dir, "totals"), TOTALS, ["category"]).create_if_absent()
    keys = [F.col("product_category").alias("category")]
    run(keyed_totals_stream(source(spark, folder), keys, table, os.path.join(scratch_dir, "c1")))
    first = as_set(table.read(), "category", "total_sales")
    run(keyed_totals_stream(source(spark, folder), keys, table, os.path.join(scratch_dir, "c2")))
    assert as_set(table.read(), "category", "total_sales") == first


def test_sales_tables_over_micro_batches(spark, scratch_dir, landing):
    folder, records = landing
    root = scratch_dir
    daily = KeyedTable(spark, f"{root}/daily", DAILY_SUMS_SCHEMA, DAILY_SUMS_KEYS).create_if_absent()
    tables = {name: KeyedTable(spark, f"{root}/{name}", *KEYED_TABLES[name]).create_if_absent()
              for name in ["sales_per_category", "sales_per_day", "sales_per_month"]}
    run(sales_stream(source(spark, folder), f"{root}/ckpt", daily, category=tables["sales_per_category"],
                     day=tables["sales_per_day"], month=tables["sales_per_month"]))
    tx = batch_tx(spark, records)
    cum = sales.cumulative_category_sales(tx)
    assert as_set(tables["sales_per_category"].read(), "transaction_date", "category", "total_sales", "day_sales") \
        == as_set(cum, "transaction_date", "category", "total_sales", "day_sales")
    assert as_set(tables["sales_per_day"].read(), "transaction_date", "total_sales") \
        == as_set(sales.totals_per_day(tx), "transaction_date", "total_sales")
    assert as_set(tables["sales_per_month"].read(), "year", "month", "total_sales") \
        == as_set(sales.totals_per_month(tx), "year", "month", "total_sales")


def test_month_of_year_stream(spark, scratch_dir, landing):
    folder, records = landing
    schema = T.StructType([T.StructField("first_year", T.IntegerType()), T.StructField("month", T.IntegerType()),
                           T.StructField("total_sales", T.DoubleType())])
    table = KeyedTable(spark, f"{scratch_dir}/moy", schema, ["month"]).create_if_absent()
    run(month_of_year_stream(source(spark, folder), table, f"{scratch_dir}/ckpt"))
    assert as_set(table.read(), "first_year", "month", "total_sales") == \
        as_set(sales.totals_per_month_of_year(batch_tx(spark, records)), "first_year", "month", "total_sales")


def test_running_totals_stream(spark, scratch_dir, landing):
    folder, records = landing
    out = f"{scratch_dir}/emitted"
    run(running_category_stream(source(spark, folder), out, f"{scratch_dir}/ckpt"))
    expected = sales.running_totals(batch_tx(spark, records), [F.col("product_category")], ["category"])
    assert as_set(read_emitted(spark, out), "partition", "offset", "category", "running_total") == \
        as_set(expected, "partition", "offset", "category", "running_total")


def test_running_totals_of_a_topic_landed_out_of_order(spark, scratch_dir):
    ensure_utc(spark)
    folder, records = f"{scratch_dir}/landing", golden_records()
    for part in (records[5:], records[2:4], BAD, records[0:2] + records[4:5]):
        land(spark, folder, part)
        run(running_category_stream(source(spark, folder), f"{scratch_dir}/emitted", f"{scratch_dir}/ckpt"))
    expected = sales.running_totals(batch_tx(spark, records), [F.col("product_category")], ["category"])
    assert as_set(read_emitted(spark, f"{scratch_dir}/emitted"), "partition", "offset", "category", "running_total") == \
        as_set(expected, "partition", "offset", "category", "running_total")


def test_a_batch_of_many_weeks_writes_few_files(spark, scratch_dir):
    ensure_utc(spark)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [record(payload(), i, ts=start + dt.timedelta(weeks=i % 20, seconds=i)) for i in range(400)]
    records_df(spark, rows).repartition(4).write.parquet(f"{scratch_dir}/landing")
    messages = topic_file_stream(spark, f"{scratch_dir}/landing")
    run(running_category_stream(messages, f"{scratch_dir}/emitted", f"{scratch_dir}/ckpt"))
    for state in ["amounts", "slices"]:
        assert len(glob.glob(f"{scratch_dir}/ckpt/{state}/week=*/*/*.parquet")) <= 20 + 4  # weeks, and tasks of a shuffle


def test_complete_job_goes_on_where_it_stopped(spark, scratch_dir):
    folder, output = f"{scratch_dir}/landing", f"{scratch_dir}/output"
    taken = []
    for part in (golden_records(range(0, 5)), golden_records(range(5, 8)) + BAD):
        land(spark, folder, part)
        query = start_job(source(spark, folder), output)
        run(query)
        taken.append(sum(p.numInputRows for p in query.recentProgress))
    assert taken == [5, 6]
    counts = {r["output"]: r["row_count"] for r in fanout_outputs(spark, output).collect()}
    assert counts["transactions"] == counts["index_transactions"] == 7 and counts["rejected_messages"] == 2
    assert as_set(day_table(spark, output, None).read(), "transaction_date", "total_sales") == \
        as_set(sales.totals_per_day(batch_tx(spark, golden_records())), "transaction_date", "total_sales")


def test_ingest_with_quarantine(spark, scratch_dir, landing):
    folder, records = landing
    run(ingest_with_quarantine(source(spark, folder), f"{scratch_dir}/ok", f"{scratch_dir}/bad",
                               f"{scratch_dir}/ckpt"))
    ok = spark.read.parquet(f"{scratch_dir}/ok")
    bad = spark.read.parquet(f"{scratch_dir}/bad")
    assert ok.count() == 8 and bad.count() == 2
    assert as_set(bad, "offset") == [(9,), (10,)]


def test_fact_and_index_stream(spark, scratch_dir, landing):
    folder, records = landing
    facts = KeyedTable(spark, f"{scratch_dir}/facts", *KEYED_TABLES["transactions"]).create_if_absent()
    index = KeyedTable(spark, f"{scratch_dir}/index", *KEYED_TABLES["index_transactions"]).create_if_absent()
    run(fact_stream(source(spark, folder), f"{scratch_dir}/ckpt", facts=facts, index=index,
                    quarantine_path=f"{scratch_dir}/bad"))
    latest = latest_transactions(batch_tx(spark, records))
    assert as_set(facts.read(), "transaction_id", "total_amount") == as_set(latest, "transaction_id", "total_amount")
    assert facts.read().where("transaction_id = 't2'").first()["total_amount"] == 40.5
    assert index.read().count() == 7


def test_daily_sums_add_each_batch_once(spark, scratch_dir):
    from shopstream.streaming.totals import add_batch_to_daily_sums, batch_daily_sums
    ensure_utc(spark)
    daily = batch_daily_sums(spark, f"{scratch_dir}/ckpt")
    first = batch_tx(spark, golden_records(range(0, 4)))
    add_batch_to_daily_sums(first, daily, 0)
    once = as_set(daily.read(), "transaction_date", "category", "day_sum")
    add_batch_to_daily_sums(first, daily, 0)
    assert as_set(daily.read(), "transaction_date", "category", "day_sum") == once
    add_batch_to_daily_sums(batch_tx(spark, golden_records(range(4, 8))), daily, 1)
    expected = sales.daily_category_sums(batch_tx(spark, golden_records()))
    assert as_set(daily.read(), "transaction_date", "category", "day_sum") == \
        as_set(expected, "transaction_date", "category", "day_sum")


def test_micro_batches_keep_the_text_of_rejected_messages_only(spark):
    from shopstream.streaming.fanout import classify_for_outputs
    ensure_utc(spark)
    messages = messages_from_records(records_df(spark, [record(payload(), 1), *BAD]))
    rows = classify_for_outputs(messages).select("offset", "value_text").collect()
    assert {row["offset"] for row in rows if row["value_text"] is not None} == {9, 10}
    assert len(rows) == 4


def test_fanout_over_micro_batches_and_replay(spark, scratch_dir, landing):
    from shopstream.streaming.fanout import fanout_stream
    folder, records = landing
    tables = {name: KeyedTable(spark, f"{scratch_dir}/{name}", *KEYED_TABLES[name]).create_if_absent()
              for name in KEYED_TABLES}

    def run_once(ckpt):
        run(fanout_stream(source(spark, folder), f"{scratch_dir}/{ckpt}", facts=tables["transactions"],
                          index=tables["index_transactions"], category=tables["sales_per_category"],
                          day=tables["sales_per_day"], month=tables["sales_per_month"],
                          quarantine_path=f"{scratch_dir}/bad"))

    def snapshot():
        return {name: sorted(tuple(r) for r in t.read().collect()) for name, t in tables.items()}

    run_once("c1")
    tx = batch_tx(spark, records)
    assert as_set(tables["sales_per_category"].read(), "transaction_date", "category", "total_sales", "day_sales") \
        == as_set(sales.cumulative_category_sales(tx), "transaction_date", "category", "total_sales", "day_sales")
    assert as_set(tables["sales_per_month"].read(), "year", "month", "total_sales") \
        == as_set(sales.totals_per_month(tx), "year", "month", "total_sales")
    assert tables["transactions"].read().count() == 7
    assert spark.read.parquet(f"{scratch_dir}/bad").count() == 2
    first = snapshot()
    run_once("c2")
    assert snapshot() == first
