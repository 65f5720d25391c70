"""Repair of quarantined messages that are wrong only in form.

Four faults are mended, together where needed: an array around the one object,
field names in other case, unknown fields, and dates like ``31/12/2023 18:05``
(UTC).  A mended message must still pass every check of decoding.  An object that
gives a field twice, whatever the case, is ambiguous and stays as it is.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.operators.decode import ACCEPTED, TYPED_STRINGS, classify_fields, parse_once
from shopstream.schema import COLUMNS, JSON_NAMES

ARRAY = r"(?s)^\s*\[(.*)\]\s*$"
DAY_FIRST = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2})$"


def _field_name(key: Column) -> Column:
    """The field that ``key`` means, its case aside; null for an unknown one."""
    names = F.create_map(*(F.lit(text) for name in JSON_NAMES for text in (name.lower(), name)))
    return F.try_element_at(names, F.translate(key, string.ascii_uppercase, string.ascii_lowercase))


def repair_messages(rejected: DataFrame) -> DataFrame:
    """Each quarantined message with ``recovered`` and, if so, its transaction.

    Returns partition, offset, message_ts, recovered and the twelve transaction
    columns, which are null where a message can't be recovered.
    """
    unwrapped = F.when(F.col("value_text").rlike(ARRAY), F.regexp_extract("value_text", ARRAY, 1)).otherwise(F.col("value_text"))
    parsed = parse_once(rejected.select("partition", "offset", "message_ts", unwrapped.alias("value_text")), "value_text", "_raw")
    typed = F.map_entries(F.from_json("value_text", "map<string,variant>"))  # repeated names too
    parsed = parsed.withColumn("_typed", F.filter(F.transform(typed, lambda e: F.struct(
        _field_name(e["key"]).alias("name"), F.schema_of_variant(e["value"]).alias("type"))), lambda e: e["name"].isNotNull()))
    once = F.size("_typed") == F.size(F.array_distinct(F.col("_typed.name")))

    def mended(entry: Column) -> Column:
        name = _field_name(entry["key"])
        date = F.regexp_replace(entry["value"], DAY_FIRST, "$3-$2-$1 $4:00")
        return F.struct(name.alias("name"), F.when(name == "transactionDate", date).otherwise(entry["value"]).alias("value"))

    known = F.filter(F.transform(F.map_entries("_raw"), mended), lambda e: e["name"].isNotNull())
    fields = parsed.withColumn("_known", F.when(F.col("_raw").isNotNull() & once, F.map_from_entries(known)))
    texts = F.struct(*(F.try_element_at("_known", F.lit(name)).alias(name) for name in JSON_NAMES))
    fields = fields.withColumn("_fields", F.when(F.col("_known").isNotNull(), texts)).withColumn("_names", F.map_keys("_known"))
    strings = F.transform(F.filter("_typed", lambda e: e["type"] == "STRING"), lambda e: e["name"])
    untyped = F.get(F.array_except(F.array(*map(F.lit, TYPED_STRINGS)), strings), F.lit(0))
    recovered = F.col("status") == ACCEPTED
    return classify_fields(fields.withColumn("_untyped", untyped)).select("partition", "offset", "message_ts", recovered.alias("recovered"),
                                                  *(F.when(recovered, F.col(c)).alias(c) for c in COLUMNS))
