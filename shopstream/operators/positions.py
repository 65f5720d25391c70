"""Consumer-group positions on the topic."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def committed_positions(offsets: DataFrame, group_id: str, topic: str) -> DataFrame:
    """One row per partition the group has committed on ``topic``:
    (partition, committed_offset), null when the position was reset."""
    return (offsets.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
            .groupBy("partition").agg(F.max("committed_offset").alias("committed_offset")))


def unconsumed(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after their partition's committed offset; partitions
    without a position are read from the earliest offset."""
    return (messages.join(positions, "partition", "left")
            .where(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")))
            .drop("committed_offset"))


def end_positions(messages: DataFrame) -> DataFrame:
    """The next offset to read per partition after consuming ``messages``."""
    return messages.groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset"))


def kafka_starting_offsets(positions: DataFrame, topic: str, partitions: list[int]) -> str:
    """``startingOffsets`` JSON for Spark's Kafka source from committed positions
    (one small row per partition); -2 means earliest."""
    known = {r["partition"]: r["committed_offset"] for r in positions.collect()}
    start = {str(p): (known.get(p) if known.get(p) is not None else -2) for p in partitions}
    return json.dumps({topic: start})
