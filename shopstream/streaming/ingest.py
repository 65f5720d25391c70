"""Streaming ingest: accepted transactions to one table, bad messages to a
quarantine table, a literal ``null`` to neither."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators.decode import accepted_transactions, classify_messages, rejected_messages
from shopstream.streaming.common import for_each_batch, quarantine, start, write_batch_partition


def ingest_with_quarantine(messages: DataFrame, accepted_path: str, quarantine_path: str,
                           checkpoint: str, available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    """Decode a message stream continuously.

    Each micro-batch is decoded once (persisted), then its accepted rows and
    its rejected rows are written as that batch's partition of their tables.
    """
    classified = classify_messages(messages)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch_partition(accepted_transactions(batch), accepted_path, batch_id)
            quarantine(rejected_messages(batch), quarantine_path)
        finally:
            batch.unpersist()

    return start(for_each_batch(classified, handle), checkpoint, available_now, processing_time)
