"""Upserts as complete SQL statements, for a database that the job can't reach.

Statements use the PostgreSQL dialect and hold their values as literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.sinks.jdbc import BATCH_SIZE, upsert_sql


def literal(column: str, data_type: T.DataType) -> Column:
    """The SQL literal of a column's value.

    Quotes are doubled, and everything else in text stands for itself.  U+0000,
    which the database can't store, is left out.
    """
    value = F.col(column)
    if isinstance(data_type, T.StringType):
        text = F.concat(F.lit("'"), F.replace(F.replace(value, F.lit("\0"), F.lit("")), F.lit("'"), F.lit("''")), F.lit("'"))
    elif isinstance(data_type, T.TimestampType):
        era = F.when(F.year(value) <= 0, F.lit(" BC'")).otherwise(F.lit("'"))
        text = F.concat(F.lit("TIMESTAMP '"), F.ltrim(F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("+")), era)
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit("NULL"))


def upsert_statements(rows: DataFrame, table: str, keys: list[str], batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add ``batch`` (a number shared by at most ``batch_size`` rows, to commit
    together) and ``statement`` to ``rows``, which hold one row per key.

    Batches are numbered within each partition, so write the result once and
    read it from there.
    """
    template = upsert_sql(table, rows.columns, keys).split("%s")
    parts = [F.lit(template[0])]
    for field, following in zip(rows.schema.fields, template[1:]):
        parts += [literal(field.name, field.dataType), F.lit(following)]
    return rows.withColumns({"batch": F.floor(F.monotonically_increasing_id() / batch_size), "statement": F.concat(*parts)})
