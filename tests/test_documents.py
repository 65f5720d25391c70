"""The document index: encoding, reading back, schema, reindexing, search."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from golden import golden_records
from messages import messages_df
from shopstream.functions.codec import transaction_line
from shopstream.operators import documents as docs
from shopstream.operators.decode import decode_transactions
from shopstream.operators.latest import latest_transactions
from shopstream.plans import batch
from shopstream.schema import COLUMNS
from shopstream.session import ensure_utc


def doc_frame(spark, sources):
    return spark.createDataFrame([(f"d{i}", s) for i, s in enumerate(sources)], "doc_id string, source string")


def test_export_then_read_back_is_identity(spark):
    """Encoding the latest versions and decoding the documents returns the same values."""
    tables = data_dir("odd")
    latest = batch.latest(spark, tables).select(*COLUMNS)
    back = docs.documents_to_transactions(docs.export_documents(latest)).drop("doc_id")
    assert latest.exceptAll(back).count() == 0 and back.exceptAll(latest).count() == 0


def test_document_fields(spark):
    ensure_utc(spark)
    tx = latest_transactions(decode_transactions(messages_df(spark, golden_records())))
    doc = json.loads(docs.export_documents(tx).where("doc_id = 't1'").first()["source"])
    assert list(doc) == ["transactionId", "productId", "productName", "productCategory",
                         "productPrice", "productQuantity", "productBrand", "totalAmount",
                         "currency", "customerId", "transactionDate", "paymentMethod"]
    assert doc["transactionDate"] == 1704016800000 and doc["totalAmount"] == 100.0


@pytest.mark.parametrize("millis, readable, iso", [
    (-1, "Wed Dec 31 23:59:59 UTC 1969", "1969-12-31T23:59:59"),
    (0, "Thu Jan 01 00:00:00 UTC 1970", "1970-01-01T00:00:00"),
    (1700000000123, "Tue Nov 14 22:13:20 UTC 2023", "2023-11-14T22:13:20"),
    (1704067199999, "Sun Dec 31 23:59:59 UTC 2023", "2023-12-31T23:59:59"),
    (1709207940000, "Thu Feb 29 11:59:00 UTC 2024", "2024-02-29T11:59:00"),
])
def test_reindex_dates(spark, millis, readable, iso):
    ensure_utc(spark)
    source = json.dumps({"transactionId": "a", "totalAmount": 1.2345e7, "transactionDate": millis,
                         "productName": "x \"transactionDate\": 5"})
    frame = doc_frame(spark, [source])
    for fn, text in [(docs.reindex_readable_date, readable), (docs.reindex_iso_date, iso)]:
        out = json.loads(fn(frame).first()["source"])
        assert out == {**json.loads(source), "transactionDate": text}


def test_reindex_keeps_null_dates(spark):
    source = '{"transactionId":"a","transactionDate":null}'
    assert docs.reindex_iso_date(doc_frame(spark, [source])).first()["source"] == source


def test_document_schema(spark):
    sources = [
        '{"i": 1, "f": 1, "s": "x", "b": true, "n": null, "m": 1, "e": 2}',
        '{"i": 2, "f": 100.0, "s": "y", "b": false, "n": null, "m": "z", "e": 1.5E3}',
        '[1, 2]', 'not json', "{'q': 1}", '{"t": 1} junk', '{"t": 1}, {"t": 1}',
    ]
    got = {r["field"]: r["data_type"] for r in docs.document_schema(doc_frame(spark, sources)).collect()}
    assert got == {"i": "bigint", "f": "double", "s": "string", "b": "boolean", "n": "string",
                   "m": "string", "e": "double"}


def test_document_schema_of_index(spark):
    got = {r["field"]: r["data_type"] for r in batch.document_schema(spark, data_dir("sf0.001")).collect()}
    assert got["transactionDate"] == "bigint" and got["totalAmount"] == "double"
    assert got["productQuantity"] == "bigint" and got["transactionId"] == "string"


def test_documents_with_an_untyped_id_are_left_out(spark):
    ensure_utc(spark)
    source = docs.export_documents(latest_transactions(decode_transactions(messages_df(spark, golden_records())))).first()["source"]
    other = json.dumps({**json.loads(source), "transactionId": 5})
    assert [r["doc_id"] for r in docs.documents_to_transactions(doc_frame(spark, [source, other])).collect()] == ["d0"]


def test_search_page(spark):
    sources = [json.dumps({"k": i}) for i in range(25)]
    frame = spark.createDataFrame([(f"id{i:02d}", s) for i, s in enumerate(sources)] + [("Z", "{}"), ("é", "{}")],
                                  "doc_id string, source string")
    page = docs.search_all(frame).collect()
    assert [r["doc_id"] for r in page] == ["Z"] + [f"id{i:02d}" for i in range(9)]
    assert {r["total_hits"] for r in page} == {27}


def test_transaction_line(spark):
    ensure_utc(spark)
    row = spark.createDataFrame(
        [("t1", None, "n", "c", 1.2345e7, 2, "b", 0.0001, "USD", "c1",
          dt.datetime(2023, 11, 14, 22, 13, 20, 120000, tzinfo=dt.timezone.utc), "card")],
        "transaction_id string, product_id string, product_name string, product_category string, "
        "product_price double, product_quantity int, product_brand string, total_amount double, "
        "currency string, customer_id string, transaction_date timestamp, payment_method string")
    line = row.select(transaction_line().alias("l")).first()["l"]
    assert line == ("Transaction(transactionId=t1, productId=null, productName=n, productCategory=c, "
                    "productPrice=1.2345E7, productQuantity=2, productBrand=b, totalAmount=1.0E-4, "
                    "currency=USD, customerId=c1, transactionDate=2023-11-14 22:13:20.12, "
                    "paymentMethod=card)")
    whole = row.withColumn("transaction_date", F.lit(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)))
    assert "transactionDate=2024-01-01 00:00:00.0," in whole.select(transaction_line()).first()[0]


def test_bulk_requests(spark, scratch_dir):
    import glob
    from shopstream.sinks.bulk import write_bulk_requests
    sources = [json.dumps({"transactionId": f"t{i}", "n": i}) for i in range(5)]
    frame = spark.createDataFrame([(f"t{i}", s) for i, s in enumerate(sources)], "doc_id string, source string")
    out = f"{scratch_dir}/bulk"
    write_bulk_requests(frame, out, "transactions")
    write_bulk_requests(frame, out, "transactions")
    seen = {}
    for name in glob.glob(f"{out}/part-*"):
        lines = open(name).read().splitlines()
        assert len(lines) % 2 == 0
        for action, source in zip(lines[::2], lines[1::2]):
            meta = json.loads(action)["index"]
            assert meta["_index"] == "transactions"
            seen[meta["_id"]] = json.loads(source)
    assert seen == {f"t{i}": {"transactionId": f"t{i}", "n": i} for i in range(5)}


@pytest.mark.parametrize("job", ["upsert_documents", "search_index_job", "stream_index_documents"])
def test_index_after_load(spark, job):
    """The index after a load equals the stored documents with each exported
    id replaced, compared by parsed fields."""
    import pyarrow.parquet as pq
    from shopstream.plans import jobs, streams
    tables = data_dir("odd")
    expected = {r["doc_id"]: json.loads(r["source"])
                for r in pq.read_table(f"{tables}/tx_documents.parquet").to_pylist()}
    for r in batch.export_documents(spark, tables).collect():
        expected[r["doc_id"]] = json.loads(r["source"])
    fn = getattr(jobs, job, None) or getattr(streams, job)
    got = {r["doc_id"]: json.loads(r["source"]) for r in fn(spark, tables).collect()}
    assert got == expected
