"""The versions that an entity's attributes went through, with their periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.schema import ARRIVAL_ORDER

PRODUCT_ATTRIBUTES = ["product_name", "product_category", "product_brand", "product_price"]
# Width of the time slices that a key's messages are split into.
SLICE_SECONDS = 3600


def attribute_history(tx: DataFrame, key: str, attributes: Sequence[str],
                      slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row per run of successive messages of ``key`` with the same ``attributes``.

    Null equals null, text compares exactly, and values that return start a new
    version.  Rows without a key are left out.  Columns: the key, ``version`` from
    1, the attributes, ``valid_from``, ``valid_to`` (null for the current version) and
    ``messages``.

    Changes are found within time slices of a key; a second window, over one row
    per key and slice, links the slices, so a key with very many messages is
    spread over its slices.
    """
    values = F.struct(*attributes)
    order = F.struct(*ARRIVAL_ORDER)
    piece = F.floor(F.unix_micros("message_ts") / (slice_seconds * 1_000_000))
    rows = tx.where(F.col(key).isNotNull()).select(key, piece.alias("piece"), values.alias("values"), *ARRIVAL_ORDER)

    arrival = Window.partitionBy(key, "piece").orderBy(*ARRIVAL_ORDER)
    inside = rows.withColumns({"place": F.row_number().over(arrival), "before": F.lag("values").over(arrival)})
    inside = inside.withColumn("changed", (F.col("place") > 1) & ~F.col("values").eqNullSafe(F.col("before"))).drop("before")
    inside = inside.withColumn("changes", F.sum(F.col("changed").cast("long")).over(
        arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    pieces = inside.groupBy(key, "piece").agg(F.min_by("values", order).alias("first"), F.max_by("values", order).alias("last"),
                                              F.max("changes").alias("changes"))
    by_time = Window.partitionBy(key).orderBy("piece")
    pieces = pieces.withColumn("opens", (F.row_number().over(by_time) == 1) | ~F.col("first").eqNullSafe(F.lag("last").over(by_time)))
    earlier = F.sum(F.col("changes") + F.col("opens").cast("long")).over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    pieces = pieces.select(key, "piece", "opens", (earlier - F.col("changes")).alias("base"))

    numbered = inside.join(pieces, [key, "piece"]).select(
        key, (F.col("base") + F.col("changes")).alias("version"), "values", "message_ts",
        (F.col("changed") | ((F.col("place") == 1) & F.col("opens"))).alias("starts"))
    # a message that starts a version also ends the one before it
    own = F.struct("version", "values", F.col("message_ts").alias("start"), F.lit(None).cast("timestamp").alias("end"), F.lit(1).alias("n"))
    ended = F.struct((F.col("version") - 1).alias("version"), F.lit(None).cast(rows.schema["values"].dataType).alias("values"),
                     F.lit(None).cast("timestamp").alias("start"), F.col("message_ts").alias("end"), F.lit(0).alias("n"))
    marks = numbered.select(key, F.explode(F.when(F.col("starts") & (F.col("version") > 1), F.array(own, ended))
                                           .otherwise(F.array(own))).alias("mark")).select(key, "mark.*")
    return (marks.groupBy(key, "version")
            .agg(F.first("values", ignorenulls=True).alias("values"), F.min("start").alias("valid_from"),
                 F.max("end").alias("valid_to"), F.sum("n").alias("messages"))
            .select(key, "version", "values.*", "valid_from", "valid_to", "messages"))
