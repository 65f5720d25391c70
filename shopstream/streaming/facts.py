"""Streaming maintenance of the transaction table and the document index.

Per micro-batch: decode, keep the last arrival of each id, upsert the
transaction table and the index, and quarantine bad messages.  Rows carry their arrival, so the last version
to arrive wins however the topic is split into batches, and repeating a batch
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators.decode import accepted_transactions, classify_messages, rejected_messages
from shopstream.operators.documents import export_documents
from shopstream.operators.latest import latest_transactions
from shopstream.sinks.bulk import write_bulk_requests
from shopstream.schema import ARRIVAL_ORDER
from shopstream.sinks.keyed_table import KeyedTable
from shopstream.streaming.common import for_each_batch, quarantine, start


def fact_stream(messages: DataFrame, checkpoint: str, facts: KeyedTable | None = None,
                index: KeyedTable | None = None, quarantine_path: str | None = None,
                bulk_path: str | None = None, index_name: str = "transactions",
                available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Upsert each micro-batch's latest versions into ``facts`` and/or ``index``,
    write its rejected messages to ``quarantine_path`` and, with ``bulk_path``,
    its documents as bulk index requests (one folder per micro-batch)."""
    classified = classify_messages(messages)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if quarantine_path:
                quarantine(rejected_messages(batch), quarantine_path)
            latest = latest_transactions(accepted_transactions(batch))
            if facts is not None or index is not None or bulk_path:
                latest = latest.persist()
            try:
                if facts is not None:
                    facts.upsert(latest)
                if index is not None:
                    index.upsert(export_documents(latest, keep=ARRIVAL_ORDER))
                if bulk_path:
                    write_bulk_requests(export_documents(latest), f"{bulk_path}/batch_id={batch_id}",
                                        index_name)
            finally:
                latest.unpersist()
        finally:
            batch.unpersist()

    return start(for_each_batch(classified, handle), checkpoint, available_now, processing_time)
