"""Product history, staged SQL statements and index changes."""

import datetime as dt
import json
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import compare, data_dir, duckdb_rows, diff_rows
from messages import messages_df, payload, record
from shopstream.operators.decode import decode_transactions
from shopstream.operators.documents import export_documents, index_changes
from shopstream.operators.history import PRODUCT_ATTRIBUTES, attribute_history
from shopstream.operators.reports import month_close_restatement
from shopstream.plans import batch, jobs, jobs_sql
from shopstream.schema import KEYED_TABLES, TRANSACTION_SCHEMA
from shopstream.session import ensure_utc, run_folder
from shopstream.sinks.statements import upsert_statements


def test_product_history_job(spark):
    tables = data_dir("odd")
    assert compare(jobs.product_history_job(spark, tables), tables, jobs_sql.PRODUCT_HISTORY_JOB_SQL) == []


@pytest.mark.parametrize("slice_seconds", [1, 10**9])
def test_history_is_the_same_for_any_slice(spark, slice_seconds):
    tables = data_dir("sf0.001")
    got = attribute_history(batch.accepted(spark, tables), "product_id", PRODUCT_ATTRIBUTES, slice_seconds)
    assert diff_rows([tuple(r) for r in got.collect()], duckdb_rows(tables, jobs_sql.PRODUCT_HISTORY_JOB_SQL)[1]) == []


def test_returning_values_start_a_new_version(spark):
    ensure_utc(spark)
    prices = [5, 5, None, 5]
    tx = decode_transactions(messages_df(spark, [record(payload(transactionId=f"t{i}", productBrand=p and "acme"), i * 4000)
                                                 for i, p in enumerate(prices)]))
    rows = attribute_history(tx, "product_id", PRODUCT_ATTRIBUTES).orderBy("version").collect()
    assert [(r["version"], r["product_brand"], r["messages"]) for r in rows] == [(1, "acme", 2), (2, None, 1), (3, "acme", 1)]
    assert [r["valid_to"] for r in rows] == [rows[1]["valid_from"], rows[2]["valid_from"], None]


def test_month_close_counts_the_version_known_then(spark):
    ensure_utc(spark)
    after_close = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    before = after_close - dt.timedelta(hours=1)
    rows = [record(payload(), 0, ts=before), record(payload(totalAmount=70), 1, ts=after_close),
            record(payload(transactionId="late", totalAmount=5), 2, ts=after_close)]
    got = month_close_restatement(decode_transactions(messages_df(spark, rows))).collect()
    assert [tuple(r) for r in got] == [(2023, 12, 100.0, 75.0, -25.0)]


# Made up to need care in SQL text and JSON.
ODD_TEXT = "it's; \\' DROP \"x\"\n--"
ODD_ROWS = [
    ("a'1", ODD_TEXT, None, "", 1e-7, -3, "é漢😀", 1.5e15, "USD", "nul\0l", dt.datetime(2024, 2, 29, 1, 2, 3, 4000), None),
    ("b", None, None, "x", 0.1, 2**31 - 1, None, -2.5, None, None, None, None)]


def test_statement_literals_denote_the_values(spark):
    rows = spark.createDataFrame(ODD_ROWS, TRANSACTION_SCHEMA)
    got = upsert_statements(rows, "transactions", KEYED_TABLES["transactions"][1]).collect()
    for expected, row in zip(ODD_ROWS, got):
        values = row["statement"].split(" VALUES ", 1)[1].rsplit(" ON CONFLICT ", 1)[0]
        [found] = duckdb.sql(f"SELECT * FROM (VALUES {values})").fetchall()
        assert [float(v) if isinstance(v, (int, float, Decimal)) else v for v in found] == [
            v.replace("\0", "") if isinstance(v, str) else v for v in expected]


def test_batches_hold_at_most_their_size(spark):
    rows = spark.range(0, 2500, 1, 3).selectExpr("string(id) AS transaction_id")
    sizes = upsert_statements(rows, "t", ["transaction_id"], 100).groupBy("batch").count().collect()
    assert sum(r["count"] for r in sizes) == 2500 and max(r["count"] for r in sizes) <= 100


def test_index_changes(spark):
    ensure_utc(spark)
    names = ["same", "spaced", "text_number", "extra", "trailing", "not_json", "missing_field", "null_text", "new"]
    facts = spark.createDataFrame([(n, *ODD_ROWS[0][1:4], float("nan"), *ODD_ROWS[0][5:]) for n in names], TRANSACTION_SCHEMA)
    sources = {r["doc_id"]: r["source"] for r in export_documents(facts).collect()}
    body = {n: {**json.loads(s), "productPrice": None} for n, s in sources.items()}
    body["text_number"]["productQuantity"] = "-3"
    body["extra"]["more"] = 1
    del body["missing_field"]["paymentMethod"]
    body["null_text"]["paymentMethod"] = "null"
    docs = {n: json.dumps(b, separators=(",", ":")) for n, b in body.items() if n != "new"}
    docs |= {"spaced": json.dumps(dict(reversed(body["spaced"].items())), indent=2), "trailing": docs["trailing"] + " {}",
             "not_json": "[1", "old": "{}"}
    index = spark.createDataFrame(list(docs.items()), "doc_id string, source string")
    changes = {r["doc_id"]: (r["action"], r["source"]) for r in index_changes(facts, index).collect()}
    replaced = {"text_number", "extra", "trailing", "not_json", "missing_field", "null_text"}
    assert {n: a for n, (a, _) in changes.items()} == {**dict.fromkeys(replaced, "replace"), "new": "add", "old": "delete"}
    assert json.loads(changes["new"][1]) == body["new"] and changes["old"][1] is None


def test_a_second_sync_changes_nothing(spark):
    """Even on an index whose documents a streaming job wrote, with their arrival."""
    tables = data_dir("odd")
    facts = batch.read_table(spark, tables, "tx_facts")
    root = run_folder(spark, "sync")
    jobs.run_fact_job(spark, tables, root, facts=False, index=True)
    index = jobs.index_table(spark, root, tables)
    changes = jobs.sync_index(facts, index, f"{root}/first")
    assert {r[0] for r in changes.select("action").distinct().collect()} == {"add", "replace", "delete"}
    assert jobs.sync_index(facts, index, f"{root}/second").count() == 0
    assert index.read().count() == facts.count()


def test_sync_index_job(spark):
    tables = data_dir("odd")
    changes = jobs.sync_index_job(spark, tables)
    documents, facts = (batch.read_table(spark, tables, name) for name in ("tx_documents", "tx_facts"))
    added, deleted = (changes.where(F.col("action") == action).count() for action in ("add", "delete"))
    assert documents.count() + added - deleted == facts.count() and deleted > 0

