"""Latest version per transaction id, and an audit of repeated ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.schema import ARRIVAL_ORDER, COLUMNS


def latest_per_key(tx: DataFrame, key: str = "transaction_id",
                   order_cols: list[str] = ARRIVAL_ORDER) -> DataFrame:
    """The last row of each key in arrival order, all its values kept (nulls too).

    A rank-one window: Spark limits each key to its last row on every
    mapper before the shuffle (a partial group limit), so a key repeated
    very often costs no more shuffle than one repeated once per mapper.
    """
    last_first = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order_cols])
    return (tx.withColumn("_rank", F.row_number().over(last_first))
            .where(F.col("_rank") == 1).drop("_rank"))


def latest_transactions(tx: DataFrame) -> DataFrame:
    """Latest accepted version of each transaction id, the last to arrive winning
    whatever its event time.  Columns: the twelve fields, and the partition,
    offset and message_ts of the winning message."""
    return latest_per_key(tx).select(*COLUMNS, "partition", "offset", "message_ts")


def transaction_versions(tx: DataFrame) -> DataFrame:
    """Ids with two or more accepted messages: message count, distinct versions
    of the other eleven fields (null equal to null), first and last arrival
    time, and whether the amount changed."""
    others = [c for c in COLUMNS if c != "transaction_id"]
    return (tx.groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct(F.struct(*others)).alias("versions"),
                 F.min("message_ts").alias("first_ts"),
                 F.max("message_ts").alias("last_ts"),
                 (F.min("total_amount") != F.max("total_amount")).alias("amount_changed"))
            .where(F.col("messages") >= 2))
