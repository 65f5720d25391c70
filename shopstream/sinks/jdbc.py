"""Batched upserts into a relational table over a database connection.

Each Spark partition opens one connection (from a factory built from
configuration, so credentials never appear in code), sends its rows as
parameterised ``INSERT ... ON CONFLICT ... DO UPDATE`` batches of at most
``batch_size`` rows, or sooner once ``flush_seconds`` have passed since the
last flush, and retries a failed batch up to ``max_retries`` times, each time on
a new connection, before failing the task (Spark then retries the task).  The load must hold one row
per key (apply the latest-version reduction first), so one statement never
updates a row twice and replaying a partition rewrites the same values.

The table is created once, before any rows are written, with its primary
key.  The statements use the PostgreSQL dialect.
"""

from __future__ import annotations

import contextlib
import importlib
import time
from typing import Any, Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_SIZE = 1000
FLUSH_SECONDS = 0.2
MAX_RETRIES = 5

_SQL_TYPES = {
    T.StringType: "VARCHAR(255)", T.DoubleType: "DOUBLE PRECISION", T.IntegerType: "INTEGER",
    T.LongType: "BIGINT", T.TimestampType: "TIMESTAMP", T.DateType: "DATE",
}


def create_table_sql(table: str, schema: T.StructType, keys: list[str]) -> str:
    """``CREATE TABLE IF NOT EXISTS`` with the columns of ``schema`` and its primary key."""
    cols = ", ".join(f"{f.name} {_SQL_TYPES[type(f.dataType)]}" for f in schema.fields)
    return f"CREATE TABLE IF NOT EXISTS {table} ({cols}, PRIMARY KEY ({', '.join(keys)}))"


def upsert_sql(table: str, columns: list[str], keys: list[str]) -> str:
    """Insert one row; on a key conflict replace every other column, nulls included."""
    others = [c for c in columns if c not in keys]
    placeholders = ", ".join(["%s"] * len(columns))
    updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in others)
    return (f"INSERT INTO {table} ({', '.join(columns)}) VALUES ({placeholders}) "
            f"ON CONFLICT ({', '.join(keys)}) DO UPDATE SET {updates}")


class ConnectionFactory:
    """Opens DB-API connections with settings read from configuration.

    ``module`` is the DB-API driver module (for example ``psycopg2``) and
    ``options`` its ``connect`` keyword arguments.  The factory is pickled
    to the executors, which import the driver themselves.
    """

    def __init__(self, module: str, **options: Any):
        self.module = module
        self.options = options

    @classmethod
    def from_conf(cls, spark: SparkSession, prefix: str = "spark.shopstream.jdbc.") -> "ConnectionFactory":
        """Settings from the Spark conf: ``<prefix>module`` plus one key per
        connect argument, such as ``<prefix>host`` or ``<prefix>password``."""
        settings = {k[len(prefix):]: v for k, v in spark.sparkContext.getConf().getAll()
                    if k.startswith(prefix)}
        module = settings.pop("module")
        return cls(module, **settings)

    def __call__(self):
        return importlib.import_module(self.module).connect(**self.options)


def _discard(connection: Any) -> None:
    """Close a connection, which drops what it hasn't committed; a dead one may refuse."""
    if connection is not None:
        with contextlib.suppress(Exception):
            connection.close()


def write_partition(rows: Iterable, connect: Callable[[], Any], statement: str, columns: list[str],
                    batch_size: int = BATCH_SIZE, flush_seconds: float = FLUSH_SECONDS,
                    max_retries: int = MAX_RETRIES, clock: Callable[[], float] = time.monotonic,
                    pause: Callable[[float], None] = time.sleep) -> int:
    """Send one partition's rows in batches; returns the number of rows written."""
    connection = None
    written = 0
    try:
        batch: list[tuple] = []
        last_flush = clock()

        def flush() -> None:
            nonlocal connection, batch, last_flush, written
            for attempt in range(max_retries + 1):
                try:
                    connection = connection or connect()
                    cursor = connection.cursor()
                    cursor.executemany(statement, batch)
                    connection.commit()
                    break
                except Exception:
                    _discard(connection)
                    connection = None
                    if attempt == max_retries:
                        raise
                    pause(min(2 ** attempt * 0.1, 5.0))
            written += len(batch)
            batch = []
            last_flush = clock()

        for row in rows:
            batch.append(tuple(row[c] for c in columns))
            if len(batch) >= batch_size or clock() - last_flush >= flush_seconds:
                flush()
        if batch:
            flush()
    finally:
        _discard(connection)
    return written


def jdbc_upsert(df: DataFrame, connect: ConnectionFactory, table: str, keys: list[str],
                batch_size: int = BATCH_SIZE, flush_seconds: float = FLUSH_SECONDS,
                max_retries: int = MAX_RETRIES) -> None:
    """Create ``table`` if absent, then upsert ``df`` (one row per key) from
    the executors, one connection per partition."""
    connection = connect()
    try:
        connection.cursor().execute(create_table_sql(table, df.schema, keys))
        connection.commit()
    finally:
        connection.close()
    columns = df.columns
    statement = upsert_sql(table, columns, keys)
    df.foreachPartition(lambda rows: write_partition(
        rows, connect, statement, columns, batch_size, flush_seconds, max_retries))
