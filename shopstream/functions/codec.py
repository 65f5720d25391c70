"""Encodings of a transaction: the JSON search document and the text line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstream.functions.dates import timestamp_line_text
from shopstream.schema import TRANSACTION_FIELDS


def document_json() -> Column:
    """The camelCase JSON document of a transaction row.

    All twelve fields are written, nulls as ``null``; ``transactionDate`` is
    integer epoch milliseconds.  Doubles print as the JVM prints them
    (``100.0``, ``1.2345E7``).
    """
    parts = []
    for json_name, column, kind in TRANSACTION_FIELDS:
        value = F.col(column)
        if kind == "timestamp":
            value = F.unix_millis(value.cast("timestamp"))
        parts.append(value.alias(json_name))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})


def transaction_line() -> Column:
    """``Transaction(transactionId=..., ..., paymentMethod=...)`` for a row.

    Strings appear raw and null as ``null``; doubles use the JVM's shortest
    round-trip text (``.0`` for whole values, exponent form from 1e7 and
    below 1e-3); the date is ``yyyy-MM-dd HH:mm:ss.f`` in UTC.
    """
    pieces: list[Column] = []
    for i, (json_name, column, kind) in enumerate(TRANSACTION_FIELDS):
        value = F.col(column)
        if kind == "timestamp":
            text = timestamp_line_text(value.cast("timestamp"))
        else:
            text = value.cast("string")
        sep = "" if i == 0 else ", "
        pieces += [F.lit(f"{sep}{json_name}="), F.coalesce(text, F.lit("null"))]
    return F.concat(F.lit("Transaction("), *pieces, F.lit(")"))
