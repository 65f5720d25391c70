"""Bulk index requests for a search server, written as files.

For every document a file has an ``index`` action line naming the index and the
document id, then the source line.  A sender posts each file to ``_bulk``, in
requests of as many pairs of lines as the server takes.  That replaces the documents
of those ids, so sending a file again changes nothing.  There is one file for each
partition, written by the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bulk_request_lines(docs: DataFrame, index: str) -> DataFrame:
    """One two-line text record (action, source) per document."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"),
                                         F.col("doc_id").alias("_id")).alias("index")))
    return docs.select(F.concat(action, F.lit("\n"), F.col("source")).alias("value"))


def write_bulk_requests(docs: DataFrame, path: str, index: str) -> None:
    """Write index requests for ``docs`` to ``path``, replacing what an earlier
    attempt wrote there."""
    bulk_request_lines(docs, index).write.mode("overwrite").text(path)
