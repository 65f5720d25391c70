"""Builders of small topic tables for tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from shopstream.sources.topic import TOPIC_FILE_SCHEMA, messages_from_records

BASE = {"transactionId": "t1", "productId": "p1", "productName": "headphones",
        "productCategory": "electronic", "productPrice": 50.0, "productQuantity": 2,
        "productBrand": "acme", "totalAmount": 100.0, "currency": "USD", "customerId": "c1",
        "transactionDate": "2023-12-31T10:00:00.000Z", "paymentMethod": "credit_card"}


def payload(**changes) -> bytes:
    """The base message with fields changed; a value of ... removes the field."""
    body = {k: v for k, v in {**BASE, **changes}.items() if v is not ...}
    return json.dumps(body).encode()


def record(value: bytes | None, offset: int, partition: int = 0,
           ts: dt.datetime | None = None, topic: str = "shop_transactions", key: bytes | None = b"c1"):
    ts = ts or dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=offset)
    return (key, value, topic, partition, offset, ts, 0)


def records_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TOPIC_FILE_SCHEMA)


def messages_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return messages_from_records(records_df(spark, rows))
