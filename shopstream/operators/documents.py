"""The transaction search index as a table of (doc_id, source) JSON documents.

Documents are written under the transaction id; a repeated id replaces its
document.  These operators encode and decode documents, infer the index's
field types, copy the index with the date rewritten, and serve the match-all
search and the dashboard breakdowns, all as DataFrame plans over the
document table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.codec import document_json
from shopstream.functions.dates import iso_second_text, readable_date_text
from shopstream.functions.money import cents, to_money
from shopstream.operators.decode import MAX_AMOUNT, epoch_millis, parse_once, parse_transaction, parse_transaction_fields, with_field_values
from shopstream.schema import COLUMNS, JSON_NAMES, TRANSACTION_FIELDS

DATE_FIELD = "transactionDate"
PAGE_SIZE = 10


def export_documents(latest: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One document per transaction: doc_id is the transaction id, source the
    camelCase JSON with every field and the date as epoch milliseconds.
    Columns named in ``keep`` stay."""
    return latest.select(F.col("transaction_id").alias("doc_id"), document_json().alias("source"), *keep)


def index_changes(facts: DataFrame, docs: DataFrame) -> DataFrame:
    """What to change in the index ``docs`` so that it holds the transactions ``facts``.

    One row per document to ``add``, ``replace`` or ``delete``, with its new source (null
    for a deletion).  A document is left alone if it is a JSON object of exactly
    the twelve fields with equal values, however it is written: numbers compare as
    numbers, and text never equals a number.  Numbers that JSON lacks (NaN and
    the infinities) count as null.
    """
    finite = {c: F.when(F.abs(c) < float("inf"), F.col(c)) for _, c, kind in TRANSACTION_FIELDS if kind == "double"}
    wanted = export_documents(facts.withColumns(finite), COLUMNS).withColumnRenamed("source", "wanted")
    stored = parse_once(docs.select("doc_id", "source"), "source", "parsed", "map<string,variant>").select("doc_id", F.lit(True).alias("stored"), "parsed")

    same = F.size("parsed") == len(COLUMNS)
    for json_name, column, kind in TRANSACTION_FIELDS:
        value = F.try_element_at("parsed", F.lit(json_name))
        found = F.schema_of_variant(value)
        if kind == "string":
            equal = (found == "STRING") & (F.try_variant_get(value, "$", "string") == F.col(column))
        else:
            expected = F.unix_millis(column) if kind == "timestamp" else F.col(column)
            equal = found.rlike("^(BIGINT|DECIMAL|DOUBLE)") & (F.try_variant_get(value, "$", "double") == expected.cast("double"))
        same = same & F.map_contains_key("parsed", F.lit(json_name)) & F.when(F.col(column).isNull(), F.is_variant_null(value)).otherwise(equal)
    action = (F.when(F.col("stored").isNull(), "add").when(F.col("wanted").isNull(), "delete")
              .when(~F.coalesce(same, F.lit(False)), "replace"))
    return (wanted.join(stored, "doc_id", "full").select("doc_id", action.alias("action"), F.col("wanted").alias("source"))
            .where(F.col("action").isNotNull()))


def documents_to_transactions(docs: DataFrame) -> DataFrame:
    """Typed transactions read back from documents.

    A document qualifies when its source is a JSON object holding the twelve
    fields and passing the message checks, with ``transactionDate`` as epoch
    milliseconds or null; other documents are left out.
    """
    parsed = with_field_values(parse_transaction(docs.select("doc_id", "source"), "source", "_f"), "_f")
    columns, checks = parse_transaction_fields("_f")
    raw_date = F.col("_f")[DATE_FIELD]
    all_fields = F.size(F.array_except(F.array(*[F.lit(n) for n in JSON_NAMES]), "_names")) == 0
    ok = F.col("_f").isNotNull() & all_fields & (raw_date.isNull() | raw_date.rlike(r"^-?\d+$"))
    for condition, _ in [*checks, (F.col("_untyped").isNotNull(), "")]:
        ok = ok & ~F.coalesce(condition, F.lit(False))
    row = F.struct(F.col("doc_id"), *[columns[c].alias(c) for c in COLUMNS], ok.alias("_ok"))
    typed = parsed.select(row.alias("_row")).select(F.explode(F.array("_row")).alias("_r")).select("_r.*")
    return typed.where(F.col("_ok")).drop("_ok")


def document_schema(docs: DataFrame) -> DataFrame:
    """Field types of the index inferred from every document that is a JSON object.

    bigint: every non-null value is a JSON integer; double: numbers with at
    least one fraction or exponent; boolean: every non-null value is true or
    false; string: any string, a mix of kinds, or only nulls.  Nested
    objects and arrays report ``struct`` and ``array``.

    Each document is parsed once, and its fields are reduced to their types before
    they are counted, so only a few rows for each field are shuffled.
    """
    typed = parse_once(docs.select("source"), "source", "_fields", "map<string,variant>").select(F.explode("_fields").alias("field", "value"))
    pairs = typed.select("field", F.schema_of_variant("value").alias("kind"))
    kind = F.col("kind")
    is_number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    # a number without a fraction is only a decimal where it has too many digits for a bigint
    fractional = is_number & ~kind.rlike(r"INT$|^DECIMAL\((19|[23]\d),0\)$")
    flags = pairs.groupBy("field").agg(
        F.max(kind == "STRING").alias("s"),
        F.max(kind == "BOOLEAN").alias("b"),
        F.max(is_number).alias("n"),
        F.max(fractional).alias("f"),
        F.max(kind.startswith("OBJECT")).alias("o"),
        F.max(kind.startswith("ARRAY")).alias("a"))
    kinds = (F.col("s").cast("int") + F.col("b").cast("int") + F.col("n").cast("int")
             + F.col("o").cast("int") + F.col("a").cast("int"))
    data_type = (F.when(F.col("s") | (kinds > 1) | (kinds == 0), F.lit("string"))
                 .when(F.col("b"), F.lit("boolean"))
                 .when(F.col("o"), F.lit("struct"))
                 .when(F.col("a"), F.lit("array"))
                 .when(F.col("f"), F.lit("double"))
                 .otherwise(F.lit("bigint")))
    return flags.select("field", data_type.alias("data_type"))


def reindex_date(docs: DataFrame, render: Callable[[Column], Column],
                 field: str = DATE_FIELD) -> DataFrame:
    """Copy of the index with the epoch-millisecond ``field`` rewritten as text.

    Only that value changes; the rest of each source is kept byte for byte.
    Null and non-integer values stay as they are.
    """
    raw = F.get_json_object("source", f"$.{field}")
    millis = epoch_millis(raw)
    text = render(F.timestamp_millis(millis))
    pattern = r'("' + field + r'"\s*:\s*)-?\d+'
    rewritten = F.regexp_replace(F.col("source"), F.lit(pattern),
                                 F.concat(F.lit('$1"'), text, F.lit('"')))
    return docs.select("doc_id", F.when(millis.isNotNull(), rewritten)
                       .otherwise(F.col("source")).alias("source"))


def reindex_readable_date(docs: DataFrame) -> DataFrame:
    """Index copy with dates like ``Tue Nov 14 22:13:20 UTC 2023``."""
    return reindex_date(docs, readable_date_text)


def reindex_iso_date(docs: DataFrame) -> DataFrame:
    """Index copy with dates like ``2023-11-14T22:13:20`` (UTC, to the second)."""
    return reindex_date(docs, iso_second_text)


def search_all(docs: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Match-all search: the first page in doc_id byte order, plus the total
    hit count on every row.  The page is a top-k, not a full sort."""
    total = docs.select(F.count(F.lit(1))).scalar()
    return (docs.orderBy("doc_id").limit(page_size)
            .select("doc_id", "source", total.alias("total_hits")))


def _dashboard_fields(docs: DataFrame) -> DataFrame:
    parsed = docs.select(F.from_json(
        "source", "productCategory string, totalAmount string, transactionDate string").alias("d"))
    value = F.col("d.totalAmount").try_cast("double")
    # no sale is this large: such a document counts, with an amount of 0
    amount = F.coalesce(cents(F.when(F.abs(value) < MAX_AMOUNT, value)), F.lit(0).cast("decimal(18,2)"))
    return parsed.select(F.col("d.productCategory").alias("category"), amount.alias("amount"),
                         F.col("d.transactionDate").alias("date_text"))


def index_category_counts(docs: DataFrame) -> DataFrame:
    """Documents and sales per productCategory of the index."""
    return (_dashboard_fields(docs).where(F.col("category").isNotNull())
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("doc_count"), to_money(F.sum("amount")).alias("total_sales")))


def index_daily_histogram(docs: DataFrame) -> DataFrame:
    """Documents and sales per UTC day of the epoch-millisecond transactionDate."""
    fields = _dashboard_fields(docs)
    millis = epoch_millis(F.col("date_text"))
    return (fields.select(F.to_date(F.timestamp_millis(millis)).alias("day"), "amount")
            .where(F.col("day").isNotNull())
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("doc_count"), to_money(F.sum("amount")).alias("total_sales")))
