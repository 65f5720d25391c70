"""Decoding topic messages into checked transactions.

Every message gets a ``status``: ``accepted`` (a typed transaction),
``skipped`` (the JSON literal ``null``, which carries no transaction) or
``rejected`` with a ``reason`` naming the first check it failed.  Accepted
and rejected rows together with skipped literals are exactly the messages,
so nothing is lost and a bad message never stops a job.

A message is accepted when its value is one JSON object whose field names
are all among the twelve transaction fields (exact case), ``transactionId``
and ``productCategory`` are strings, and no string exceeds 255 characters.
Numbers may be JSON numbers or numeric strings; a missing or null number is
0.  Quantities are cut toward zero and must fit a 32-bit int; price and
amount must be finite and below 1e16 in magnitude.  ``transactionDate`` is
epoch milliseconds, ISO-8601 date-time (optional fraction and zone, none
meaning UTC), ``yyyy-MM-dd HH:mm:ss`` (UTC) or a bare date (midnight UTC),
cut to milliseconds; missing or null gives null.

The fields are parsed once per message, on the JVM, into a struct of raw field
texts; all checks are column expressions, so decoding stays in whole-stage
code generation and scales with the number of input splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.schema import JSON_NAMES, MAX_STRING_LENGTH, STRING_FIELDS, TRANSACTION_FIELDS

ACCEPTED, REJECTED, SKIPPED = "accepted", "rejected", "skipped"

# Accepted text shapes of transactionDate: a bare date, optionally followed
# by an ISO time (optional seconds, fraction and zone) or by a plain
# " HH:mm:ss" time; or epoch milliseconds.
READABLE_DATE = (r"^\d{4}-\d{2}-\d{2}"
                 r"(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?| \d{2}:\d{2}:\d{2})?$")
EPOCH_MILLIS = r"^-?\d{1,19}$"
# A timestamp counts microseconds in 64 bits.
MAX_EPOCH_MILLIS = (2**63 - 1) // 1000
NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# One object without others inside and without escapes.
PLAIN_OBJECT = r"^\{[^{}\\]*\}\z"
# Fields that must be JSON strings, not only text.
TYPED_STRINGS = ["transactionId", "productCategory"]
# Magnitude limit of price and amount.
MAX_AMOUNT = 1e16


def with_field_values(df: DataFrame, fields: str) -> DataFrame:
    """Add the typed value of each number and date in the struct ``fields`` of raw field texts
    as a column, null where the text can't be read.

    Both the transaction and its checks use the values; as parts of those expressions they
    would be converted again for each.
    """
    return df.withColumns({_value_column(name): _READERS[kind](F.col(fields)[name])
                           for name, _, kind in TRANSACTION_FIELDS if kind != "string"})


def _value_column(name: str) -> str:
    return f"_value_{name}"


def epoch_millis(raw: Column) -> Column:
    """Epoch milliseconds as a number; null for other text and beyond a timestamp's range."""
    millis = F.when(raw.rlike(EPOCH_MILLIS), raw).try_cast("bigint")
    return F.when(millis.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), millis)


def parse_event_time(raw: Column) -> Column:
    """Timestamp of a raw ``transactionDate`` text; null when unreadable.

    Each conversion only sees text whose shape it accepts (others get null),
    so no conversion fails and throws per row.
    """
    from_millis = F.timestamp_millis(epoch_millis(raw))
    from_text = F.try_to_timestamp(F.when(raw.rlike(READABLE_DATE), raw))
    return F.date_trunc("millisecond", F.coalesce(from_millis, from_text)).cast("timestamp")


def _number(raw: Column) -> Column:
    return F.when(raw.rlike(NUMBER), raw).try_cast("double")


_READERS = {"double": _number, "int": lambda raw: _number(raw).try_cast("int"), "timestamp": parse_event_time}


def parse_transaction_fields(fields: str) -> tuple[dict[str, Column], list[tuple[Column, str]]]:
    """Typed columns and failed-check conditions for the struct ``fields`` of raw field texts, in rows
    of ``with_field_values`` with the names of all fields of the object in ``_names``.

    Returns ``(columns, checks)``: ``columns`` maps each snake_case column to
    its typed value; ``checks`` lists ``(condition, reason)`` in check order.
    """
    raw = {j: F.col(fields)[j] for j in JSON_NAMES}
    columns: dict[str, Column] = {}
    numeric_checks: list[tuple[Column, str]] = []
    for json_name, column, kind in TRANSACTION_FIELDS:
        if kind == "string":
            columns[column] = raw[json_name]
            continue
        value = F.col(_value_column(json_name))
        bad = value.isNull()
        if kind == "double":
            bad = bad | F.isnan(value) | (F.abs(value) >= MAX_AMOUNT)
        columns[column] = value if kind == "timestamp" else F.coalesce(value, F.lit(0).cast(kind))
        numeric_checks.append((raw[json_name].isNotNull() & bad, f"bad {json_name}"))
    # as many texts as fields leave no room for an unknown one; only where some are null, names are looked up
    texts = sum(text.isNotNull().cast("int") for text in raw.values())
    others = F.array_except("_names", F.array(*map(F.lit, JSON_NAMES)))
    unknown = F.when(F.size("_names") > texts, F.size(others) > 0).otherwise(False)
    too_long = F.greatest(*[F.coalesce(F.length(raw[j]), F.lit(0))
                            for j, _ in STRING_FIELDS]) > MAX_STRING_LENGTH
    checks = [
        (unknown, "unknown field"),
        (raw["transactionId"].isNull(), "missing transactionId"),
        (raw["productCategory"].isNull(), "missing productCategory"),
        (too_long, f"string longer than {MAX_STRING_LENGTH} characters"),
    ] + numeric_checks
    return columns, checks


def parse_once(df: DataFrame, json_col: str, alias: str, shape: str = "map<string,string>", **beside: Column) -> DataFrame:
    """Add ``alias``: the JSON text in ``json_col`` parsed once into a map of
    raw field texts, or into another ``shape``; null unless it is exactly one JSON object.

    Columns ``beside`` it are computed in the same step.

    The fields come out of a one-element ``explode``.  A filter on columns
    derived from it then stays above the generator instead of being pushed
    below it, where Catalyst would inline the parse into every reference.
    """
    # Inside another object, text that ends early leaves the last field unread;
    # inside an array, further fields are an error and further values are counted.
    text = F.col(json_col)
    whole = F.concat(F.lit('{"v":'), text, F.lit(',"end":1}'))
    parsed = F.from_json(whole, f"v {shape}, end int", {"allowSingleQuotes": "false"})
    listed = F.concat(F.lit("["), text, F.lit("]"))
    # json_array_length is fast but gives null for the number NaN, which has a check of its own
    count = F.coalesce(F.json_array_length(listed), F.size(F.from_json(listed, "array<map<string,string>>")))
    # braces at both ends and nowhere else can't hold more than one object
    count = F.when(text.rlike(PLAIN_OBJECT), 1).otherwise(count)
    found = F.struct(parsed.alias("in"), count.alias("values"),
                     *(column.alias(name) for name, column in beside.items()))
    fields = F.when((F.col("_parsed.in.end") == 1) & (F.col("_parsed.values") == 1), F.col("_parsed.in.v"))
    # computed before the explode, which would interpret the expressions instead of compiling them
    return df.select("*", found.alias("_found")).select(*df.columns, F.explode(F.array("_found")).alias("_parsed")).select(
        *df.columns, fields.alias(alias), *(F.col(f"_parsed.{name}").alias(name) for name in beside))


def parse_transaction(df: DataFrame, json_col: str, alias: str) -> DataFrame:
    """``parse_once`` for transactions, into a struct of the twelve raw field texts: of a field
    given more than once the last value counts.

    Adds ``_names`` too, the names of all fields of the object, and ``_untyped``: the first
    field that must be a JSON string and isn't.
    """
    text = F.col(json_col)
    # like json_array_length, json_object_keys is fast but gives null for the number NaN
    names = F.coalesce(F.json_object_keys(text), F.map_keys(F.from_json(text, "map<string,string>")))
    shape = f"struct<{', '.join(f'{name}: string' for name in JSON_NAMES)}>"
    return parse_once(df, json_col, alias, shape, _names=names, _untyped=_untyped(text))


def _untyped(text: Column) -> Column:
    """The first field that must be a JSON string and isn't one in the object ``text``.

    Where no mention of such a field is followed by anything but a string, and nothing is
    escaped, all are strings; only other objects are parsed again with their types.
    """
    escaped = F.when(text.rlike(PLAIN_OBJECT), False).otherwise(text.contains("\\"))
    doubtful = escaped | text.rlike(rf'"({"|".join(TYPED_STRINGS)})"\s*:\s*[^"\s]')
    typed = F.from_json(text, ", ".join(f"{name} variant" for name in TYPED_STRINGS))
    found = F.lit(None).cast("string")
    for name in reversed(TYPED_STRINGS):
        found = F.when(F.coalesce(F.schema_of_variant(typed[name]), F.lit("")) != "STRING", F.lit(name)).otherwise(found)
    return F.when(doubtful, found)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Decode every message and say whether it is accepted, skipped or rejected.

    Input: message columns (partition, offset, message_ts, value_text, ...).
    Output: the twelve transaction columns, partition, offset, message_ts,
    value_text, status and reason (null unless rejected).
    """
    parsed = parse_transaction(messages.select("partition", "offset", "message_ts", "value_text"), "value_text", "_fields")
    return classify_fields(parsed)


def classify_fields(parsed: DataFrame) -> DataFrame:
    """``classify_messages`` for messages with their raw field texts in the struct
    ``_fields``, the names of all their fields in ``_names`` and the first field that isn't
    a string but must be in ``_untyped``."""
    parsed = with_field_values(parsed, "_fields")
    columns, checks = parse_transaction_fields("_fields")
    # the pattern is tried at every character, so objects are told apart first
    is_null_literal = ~F.col("value_text").startswith("{") & F.col("value_text").rlike(r"^\s*null\s*$")
    reason = (F.when(F.col("value_text").isNull(), F.lit("null payload"))
              .when(is_null_literal, F.lit(None))
              .when(F.col("_fields").isNull(), F.lit("not a JSON object")))
    for condition, text in checks:
        reason = reason.when(condition, F.lit(text))
    reason = reason.when(F.col("_untyped").isNotNull(), F.concat("_untyped", F.lit(" is not a string")))
    status = (F.when(F.col("value_text").isNotNull() & is_null_literal, F.lit(SKIPPED))
              .when(F.col("_reason").isNull(), F.lit(ACCEPTED))
              .otherwise(F.lit(REJECTED)))
    # The failed check is a column before the status refers to it, so it is found
    # once.  The row is unpacked through a one-element explode so the status
    # filter cannot be pushed below it.
    row = F.struct(*[c.alias(name) for name, c in columns.items()],
                   "partition", "offset", "message_ts", "value_text",
                   status.alias("status"), F.col("_reason").alias("reason"))
    checked = parsed.withColumn("_reason", reason.cast("string")).select(row.alias("_row"))
    return checked.select(F.explode(F.array("_row")).alias("_r")).select("_r.*")


def accepted_transactions(classified: DataFrame) -> DataFrame:
    """Rows of accepted messages: the twelve fields plus topic position."""
    return (classified.where(F.col("status") == ACCEPTED)
            .select(*[c for _, c, _ in TRANSACTION_FIELDS], "partition", "offset", "message_ts"))


def rejected_messages(classified: DataFrame) -> DataFrame:
    """Quarantine rows: position, time, raw payload and the failed check."""
    return (classified.where(F.col("status") == REJECTED)
            .select("partition", "offset", "message_ts", "value_text", "reason"))


def decode_transactions(messages: DataFrame) -> DataFrame:
    """Accepted transactions of a message DataFrame (batch or stream)."""
    return accepted_transactions(classify_messages(messages))
