"""Schemas, keys and field names of the transaction data model."""

from __future__ import annotations

from pyspark.sql import types as T

TOPIC = "shop_transactions"

# The twelve fields of a transaction message, in message order:
# (JSON field name, table column name, kind).
TRANSACTION_FIELDS = [
    ("transactionId", "transaction_id", "string"),
    ("productId", "product_id", "string"),
    ("productName", "product_name", "string"),
    ("productCategory", "product_category", "string"),
    ("productPrice", "product_price", "double"),
    ("productQuantity", "product_quantity", "int"),
    ("productBrand", "product_brand", "string"),
    ("totalAmount", "total_amount", "double"),
    ("currency", "currency", "string"),
    ("customerId", "customer_id", "string"),
    ("transactionDate", "transaction_date", "timestamp"),
    ("paymentMethod", "payment_method", "string"),
]

JSON_NAMES = [j for j, _, _ in TRANSACTION_FIELDS]
COLUMNS = [c for _, c, _ in TRANSACTION_FIELDS]
STRING_FIELDS = [(j, c) for j, c, k in TRANSACTION_FIELDS if k == "string"]
MAX_STRING_LENGTH = 255

_SPARK_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "timestamp": T.TimestampType(),
}

TRANSACTION_SCHEMA = T.StructType(
    [T.StructField(c, _SPARK_TYPES[k]) for _, c, k in TRANSACTION_FIELDS])

# Position of a message on the topic, carried next to decoded rows.
POSITION_COLUMNS = ["partition", "offset", "message_ts"]
# Arrival order of messages: message time, then topic position.
ARRIVAL_ORDER = ["message_ts", "partition", "offset"]

# Columns of a broker record as Spark's Kafka source delivers it.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

CATEGORY_SALES_SCHEMA = T.StructType([
    T.StructField("transaction_date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("total_sales", T.DoubleType()),
    T.StructField("day_sales", T.DoubleType()),
])
DAY_SALES_SCHEMA = T.StructType([
    T.StructField("transaction_date", T.DateType()),
    T.StructField("total_sales", T.DoubleType()),
])
MONTH_SALES_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("total_sales", T.DoubleType()),
])
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("source", T.StringType()),
])
REJECTED_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("message_ts", T.TimestampType()),
    T.StructField("value_text", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# Keyed tables the jobs maintain: name -> (schema, primary key).
KEYED_TABLES = {
    "transactions": (TRANSACTION_SCHEMA, ["transaction_id"]),
    "sales_per_category": (CATEGORY_SALES_SCHEMA, ["transaction_date", "category"]),
    "sales_per_day": (DAY_SALES_SCHEMA, ["transaction_date"]),
    "sales_per_month": (MONTH_SALES_SCHEMA, ["year", "month"]),
    "index_transactions": (DOCUMENT_SCHEMA, ["doc_id"]),
}
