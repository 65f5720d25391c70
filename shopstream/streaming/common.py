"""Helpers shared by the streaming queries."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopstream.schema import REJECTED_SCHEMA
from shopstream.sinks.keyed_table import KeyedTable

BATCH_COLUMN = "batch_id"

# Loads after which a small table that streams read or update is compacted.
COMPACT_AFTER = 20


def write_batch_partition(df: DataFrame, path: str, batch_id: int, *within: str) -> None:
    """Write ``df`` as the ``batch_id`` partition of ``path``, replacing any
    earlier attempt of the same micro-batch and nothing else.  With columns
    ``within``, it becomes a partition within each of their values."""
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*within, BATCH_COLUMN).parquet(path))


def quarantine(rejected: DataFrame, path: str) -> None:
    """Add rejected messages to the quarantine table at ``path``, keyed by their
    place in the topic, so a replay adds none twice however it is split."""
    KeyedTable(rejected.sparkSession, path, REJECTED_SCHEMA, ["partition", "offset"]).create_if_absent().upsert(rejected)


def upkeep(*tables: KeyedTable | None) -> None:
    """Compact those of the tables that have many loads, so that a micro-batch costs the
    same however many came before.  Meant for totals, which stay small."""
    for table in tables:
        if table is not None and table.loads() >= COMPACT_AFTER:
            table.compact()


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint; ``available_now`` processes what is
    there and stops, otherwise the query runs on ``processing_time``."""
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def for_each_batch(df: DataFrame, handler: Callable[[DataFrame, int], None],
                   output_mode: str = "append") -> DataStreamWriter:
    return df.writeStream.outputMode(output_mode).foreachBatch(handler)


def await_query(query: StreamingQuery) -> None:
    """Wait for a query started with ``available_now`` and raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
