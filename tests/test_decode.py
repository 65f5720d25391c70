"""Message decoding: accepted, rejected and skipped messages, and their values."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from messages import BASE, messages_df, payload, record
from plain_decoder import decode as plain_decode
from shopstream.operators.decode import (NUMBER, READABLE_DATE, accepted_transactions, classify_messages,
                                         rejected_messages)
from shopstream.session import ensure_utc
from shopstream.sources.topic import read_topic_table


def classify_one(spark, value):
    ensure_utc(spark)
    row = classify_messages(messages_df(spark, [record(value, 0)])).collect()[0]
    return row


@pytest.mark.parametrize("date, expected", [
    (1700000000123, dt.datetime(2023, 11, 14, 22, 13, 20, 123000)),
    ("1700000000123", dt.datetime(2023, 11, 14, 22, 13, 20, 123000)),
    ("2023-11-14T22:13:20.123456", dt.datetime(2023, 11, 14, 22, 13, 20, 123000)),
    ("2023-11-15T00:13:20.123+0200", dt.datetime(2023, 11, 14, 22, 13, 20, 123000)),
    ("2023-11-14T17:13:20.123-05:00", dt.datetime(2023, 11, 14, 22, 13, 20, 123000)),
    ("2023-11-14T22:13:20Z", dt.datetime(2023, 11, 14, 22, 13, 20)),
    ("2023-11-14", dt.datetime(2023, 11, 14)),
    ("2023-11-14 22:13:20", dt.datetime(2023, 11, 14, 22, 13, 20)),
    (None, None),
    (..., None),
])
def test_accepted_dates(spark, date, expected):
    row = classify_one(spark, payload(transactionDate=date))
    assert row["status"] == "accepted"
    assert row["transaction_date"] == expected


@pytest.mark.parametrize("changes, field, expected", [
    ({"totalAmount": "12.5"}, "total_amount", 12.5),
    ({"productQuantity": 2.9}, "product_quantity", 2),
    ({"productQuantity": -2.9}, "product_quantity", -2),
    ({"productPrice": ...}, "product_price", 0.0),
    ({"totalAmount": None}, "total_amount", 0.0),
    ({"totalAmount": 1.2345e7}, "total_amount", 12345000.0),
    ({"totalAmount": -4.0}, "total_amount", -4.0),
    ({"productName": None}, "product_name", None),
    ({"productName": "  Café 超轻 🎧 "}, "product_name", "  Café 超轻 🎧 "),
    ({"productCategory": "Electronics "}, "product_category", "Electronics "),
    ({"currency": ...}, "currency", None),
])
def test_accepted_values(spark, changes, field, expected):
    row = classify_one(spark, payload(**changes))
    assert row["status"] == "accepted"
    assert row[field] == expected


@pytest.mark.parametrize("value", [
    payload(totalAmount="NaN"),
    b'{"transactionId":"t1","productCategory":"x","totalAmount":NaN}',
    b'{"transactionId":"t1","productCategory":"x","totalAmount":1e400}',
    payload(totalAmount="abc"),
    payload(totalAmount="12,50 \u20ac"),
    payload(productQuantity=3000000000),
    payload(productPrice=1e16),
    payload(couponCode="SAVE10"),
    payload(transactionId=...) .replace(b'"productId"', b'"TransactionId":"t1","productId"'),
    payload(transactionId=None),
    payload(productCategory=None),
    payload(productName="x" * 256),
    payload(transactionDate="02/01/2024 03:23"),
    payload(transactionDate="2024-02-30"),
    payload(transactionDate="2024-01"),
    payload()[:40],
    b"[" + payload() + b"]",
    b"",
    None,
    b"42",
])
def test_rejected(spark, value):
    row = classify_one(spark, value)
    assert row["status"] == "rejected"
    assert row["reason"]


def test_null_literal_is_skipped(spark):
    for value in [b"null", b"  null\n"]:
        row = classify_one(spark, value)
        assert (row["status"], row["reason"]) == ("skipped", None)


def test_every_message_lands_once(spark):
    values = [payload(), payload(transactionId="t2"), b"null", b"", None, payload(couponCode=1)]
    ensure_utc(spark)
    msgs = messages_df(spark, [record(v, i) for i, v in enumerate(values)])
    classified = classify_messages(msgs)
    accepted = accepted_transactions(classified).select("partition", "offset")
    rejected = rejected_messages(classified).select("partition", "offset")
    assert accepted.count() == 2 and rejected.count() == 3
    assert accepted.union(rejected).distinct().count() == 5
    assert classified.where(F.col("status") == "skipped").count() == 1


def test_other_topics_are_ignored(spark):
    ensure_utc(spark)
    msgs = messages_df(spark, [record(payload(), 0), record(payload(), 1, topic="shop_refunds")])
    assert msgs.count() == 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_plain_decoder(spark, scale):
    """Every message of the test tables is classified and typed like the
    plain-Python statement of the rules."""
    tables = data_dir(scale)
    expected = {}
    for r in pq.read_table(f"{tables}/tx_messages.parquet").to_pylist():
        if r["topic"] == "shop_transactions":
            expected[(r["partition"], r["offset"])] = plain_decode(r["value"])
    ensure_utc(spark)
    got = {(r["partition"], r["offset"]): r
           for r in classify_messages(read_topic_table(spark, tables)).collect()}
    assert got.keys() == expected.keys()
    for key, (status, row) in expected.items():
        assert got[key]["status"] == status, (key, got[key]["value_text"])
        if row is not None:
            for name, value in row.items():
                assert got[key][name] == value, (key, name, got[key][name], value)


def test_base_message_decodes(spark):
    row = classify_one(spark, payload())
    assert row["status"] == "accepted"
    assert row["transaction_id"] == BASE["transactionId"]
    assert row["transaction_date"] == dt.datetime(2023, 12, 31, 10)


@pytest.mark.parametrize("value", [
    payload() + b" and more", payload() + payload(), payload() + b", {}", payload() + b"]",
    payload().replace(b'"', b"'"), payload(transactionId=123), payload(transactionId=True), payload(productCategory={"a": 1}),
    payload(totalAmount="12d"), payload(totalAmount="0x1p3"), payload(productQuantity="2f"),
])
def test_only_one_json_object_with_typed_fields_is_accepted(spark, value):
    assert classify_one(spark, value)["status"] == "rejected"
    assert plain_decode(value)[0] == "rejected"


def test_dates_after_year_9999_are_kept(spark):
    ensure_utc(spark)
    tx = accepted_transactions(classify_messages(messages_df(spark, [record(payload(transactionDate=1700000000000000), 0)])))
    assert tx.select(F.unix_millis("transaction_date")).first()[0] == 1700000000000000


@pytest.mark.parametrize("value", [
    payload() + b',"z":2', b'{"x":1},"v":' + payload(), payload() + b',"end":1} junk', payload() + b'] junk', payload() + b"," + payload(), b",",
    payload(transactionId=7, productName={"transactionId": "nested"}), payload(productCategory=7, productName='"productCategory":"x"'),
    payload()[:-1] + b',"transactionId":7}',
])
def test_what_looks_like_one_object_is_rejected(spark, value):
    assert classify_one(spark, value)["status"] == "rejected"
    assert plain_decode(value)[0] == "rejected"


@pytest.mark.parametrize("value, changed", [
    (payload()[:-1] + b',"productName":"again"}', {"product_name": "again"}),
    (payload()[:-1] + b',"transactionId":"last"}', {"transaction_id": "last"}),
    (payload().replace(b"transactionId", b"transaction\\u0049d"), {}),
    (payload(productName="{x}", productBrand='a "quoted" \\ name'), {"product_name": "{x}", "product_brand": 'a "quoted" \\ name'}),
    (b"  " + payload() + b"\n", {}),
])
def test_repeated_and_escaped_names_are_accepted(spark, value, changed):
    row = classify_one(spark, value)
    status, expected = plain_decode(value)
    assert (row["status"], status) == ("accepted", "accepted")
    assert {name: row[name] for name in expected} == expected
    assert {name: row[name] for name in changed} == changed


def test_messages_are_parsed_in_compiled_steps(spark):
    plan = classify_messages(messages_df(spark, [record(payload(), 0)]))._jdf.queryExecution().optimizedPlan().toString()
    steps = [line for line in plan.splitlines() if "Generate explode" in line]
    assert steps and not any("from_json" in line for line in steps)


def test_each_value_is_read_once(spark):
    plan = classify_messages(messages_df(spark, [record(payload(), 0)]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(f", {NUMBER})") == 3  # price, quantity and amount
    assert plan.count(f", {READABLE_DATE})") == 1
