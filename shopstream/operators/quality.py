"""Monitoring of the ingest and of the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.money import cents, to_money
from shopstream.operators.decode import ACCEPTED, REJECTED, SKIPPED
from shopstream.schema import ARRIVAL_ORDER

# Size of the distinct-customer sketch: a Theta sketch keeps up to 2^14 hashes,
# so days with fewer customers are counted exactly and larger ones with
# about 0.8% relative standard error.
DISTINCT_SKETCH_LG_ENTRIES = 14
# Accuracy of the quantile sketch: rank error about n / accuracy.
QUANTILE_ACCURACY = 1000
# Two totals within this much of each other agree.
MONEY_TOLERANCE = 0.005
# A message later than this counts as late.
LATENESS_BOUND_SECONDS = 24 * 3600


def reject_rate_per_day(classified: DataFrame) -> DataFrame:
    """Messages, accepted, rejected and skipped per UTC day of message time."""
    def count_of(status: str) -> Column:
        return F.count_if(F.col("status") == status)
    return (classified.groupBy(F.to_date("message_ts").alias("message_date"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 count_of(ACCEPTED).alias("accepted"),
                 count_of(REJECTED).alias("rejected"),
                 count_of(SKIPPED).alias("skipped"))
            .withColumn("reject_share", F.col("rejected") / F.col("messages")))


def lateness_quantiles(tx: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Seconds from transaction time to message time per category: exact count
    and maximum, approximate quantiles (sketches merge map-side)."""
    delay = (F.unix_micros(F.col("message_ts").cast("timestamp"))
             - F.unix_micros(F.col("transaction_date").cast("timestamp"))) / F.lit(1e6)
    named = [f"p{round(q * 100)}" for q in quantiles]
    agg = (tx.where(F.col("transaction_date").isNotNull())
           .select("product_category", delay.alias("delay"))
           .groupBy("product_category")
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx("delay", list(quantiles), accuracy).alias("_q"),
                F.max("delay").alias("max_delay")))
    return agg.select("product_category", "n",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(named)], "max_delay")


def lateness_share_per_day(tx: DataFrame, bound_seconds: int = LATENESS_BOUND_SECONDS) -> DataFrame:
    """Per UTC day of message time: messages with a transaction time, and how many
    of them arrived more than ``bound_seconds`` after it."""
    delay = F.unix_micros("message_ts") - F.unix_micros("transaction_date")
    return (tx.where(F.col("transaction_date").isNotNull())
            .groupBy(F.to_date("message_ts").alias("message_date"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(delay > bound_seconds * 1_000_000).alias("late"))
            .withColumn("late_share", F.col("late") / F.col("messages")))


def amount_mismatches(latest: DataFrame, tolerance: float = MONEY_TOLERANCE) -> DataFrame:
    """Transactions whose total isn't their price times their quantity.

    Signs are ignored, so a full refund agrees.  Numbers are compared as the
    decimals they print as.
    """
    expected = F.col("product_price").cast("decimal(27,11)") * F.col("product_quantity")
    gap = F.abs(F.abs(F.col("total_amount").cast("decimal(27,11)")) - F.abs(expected))
    return (latest.where(gap > F.lit(str(tolerance)).cast("decimal(27,11)"))
            .select("transaction_id", "product_price", "product_quantity", "total_amount",
                    expected.cast("double").alias("expected_amount")))


def approx_distinct_customers(tx: DataFrame, day: Column,
                              lg_entries: int = DISTINCT_SKETCH_LG_ENTRIES) -> DataFrame:
    """Estimated distinct non-null customer ids per day.

    One Theta sketch per day, merged map-side, so memory per day is bounded
    whatever the number of customers and a repeated message changes nothing.
    Ids get a prefix, because the sketch skips empty text.
    """
    return (tx.groupBy(day.alias("transaction_date"))
            .agg(F.theta_sketch_agg(F.concat(F.lit("c"), "customer_id"), lg_entries).alias("_sketch"))
            .select("transaction_date",
                    F.theta_sketch_estimate("_sketch").cast("double").alias("customers_estimate")))


def consumer_lag(messages: DataFrame, offsets: DataFrame, topic: str) -> DataFrame:
    """How far each consumer group's committed position trails each partition.

    ``messages``: partition and offset of the topic's messages.
    ``offsets``: committed positions (group_id, topic, partition,
    committed_offset).  One row per group of the topic and partition with
    messages; lag counts the partition's messages at or after the committed
    offset, or all of them when nothing is committed.
    """
    committed = (offsets.where(F.col("topic") == F.lit(topic))
                 .groupBy("group_id", "partition")
                 .agg(F.max("committed_offset").alias("committed_offset")))
    # The group list is a scalar subquery over the committed-positions table,
    # so every partition row is repeated once per group without a join.
    groups = offsets.where(F.col("topic") == F.lit(topic)).select(
        F.array_sort(F.collect_set("group_id"))).scalar()
    per_partition = (messages.groupBy("partition")
                     .agg((F.max("offset") + 1).alias("end_offset"),
                          F.count(F.lit(1)).alias("messages")))
    pairs = (per_partition.select("partition", "end_offset", "messages",
                                  F.explode(groups).alias("group_id"))
             .join(committed, ["group_id", "partition"], "left"))
    # Messages at or after a committed offset, counted per (group, partition).
    behind = (messages.select("partition", "offset")
              .join(committed.where(F.col("committed_offset").isNotNull()), "partition")
              .where(F.col("offset") >= F.col("committed_offset"))
              .groupBy("group_id", "partition").agg(F.count(F.lit(1)).alias("behind")))
    return (pairs.join(behind, ["group_id", "partition"], "left")
            .select("group_id", "partition", "committed_offset", "end_offset",
                    F.when(F.col("committed_offset").isNull(), F.col("messages"))
                    .otherwise(F.coalesce(F.col("behind"), F.lit(0))).cast("bigint").alias("lag")))


def duplicate_sales_impact(tx: DataFrame, order_cols: list[str] = ARRIVAL_ORDER) -> DataFrame:
    """Per category: stream total (every accepted message), total counting
    each transaction once with its latest values, and the overcount.

    One pass over the transactions: amounts are summed per (id, category)
    with map-side partial aggregation, keeping each group's last arrival;
    a window over the few groups of each id then marks the group holding
    the id's latest message.
    """
    order = F.struct(*order_cols)
    groups = (tx.groupBy("transaction_id", F.col("product_category").alias("category"))
              .agg(F.sum(cents("total_amount")).alias("stream_sum"),
                   F.max(order).alias("last_order"),
                   F.max_by(cents("total_amount"), order).alias("last_amount")))
    latest = F.col("last_order") == F.max("last_order").over(Window.partitionBy("transaction_id"))
    per_category = (groups.select("category", "stream_sum",
                                  F.when(latest, F.col("last_amount")).alias("dedup_sum"))
                    .groupBy("category")
                    .agg(to_money(F.sum("stream_sum")).alias("stream_total"),
                         to_money(F.coalesce(F.sum("dedup_sum"), F.lit(0))).alias("dedup_total")))
    return per_category.withColumn("overcount", F.col("stream_total") - F.col("dedup_total"))


def reconcile(stored: DataFrame, computed: DataFrame, keys: list[str],
              value: str = "total_sales", tolerance: float = MONEY_TOLERANCE) -> DataFrame:
    """Keys where a stored total and a recomputed one disagree.

    A key is reported when one side is missing or the totals differ by more
    than ``tolerance``; the missing side is null.  Stored copies of one key
    collapse to one row first.
    """
    s = (stored.groupBy(*keys).agg(F.first(value, ignorenulls=True).alias("stored_total"))
         .withColumn("_stored", F.lit(True)))
    c = (computed.select(*keys, F.col(value).alias("computed_total"))
         .withColumn("_computed", F.lit(True)))
    both = s.join(c, keys, "full")
    differs = (F.col("_stored").isNull() | F.col("_computed").isNull()
               | F.col("stored_total").isNull() | F.col("computed_total").isNull()
               | (F.abs(F.col("stored_total") - F.col("computed_total")) > tolerance))
    return both.where(differs).select(*keys, "stored_total", "computed_total")
