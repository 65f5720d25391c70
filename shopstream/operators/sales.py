"""Sales totals over decoded transactions.

Every total is an exact decimal sum of amounts rounded to cents, returned as
a double.  Totals are grouped by a time column given as an expression, so the
same operator serves sale time (``functions.sale_time``) and arrival time
(``message_ts``), for totals dated by arrival.

Grouped sums are hash aggregates with map-side partial aggregation, so a
category or day holding a large share of all rows is reduced on every
mapper before the shuffle.  Running totals use a two-level prefix sum that
never puts all rows of one key into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.money import cents, to_money
from shopstream.functions.dates import sale_time
from shopstream.schema import ARRIVAL_ORDER

# Width of the time slices the running totals are split into.
RUNNING_SLICE_SECONDS = 60


def _time(time_col: Column | None) -> Column:
    return sale_time() if time_col is None else time_col


def category_totals(tx: DataFrame) -> DataFrame:
    """Total sales per product category (exact text) over all rows."""
    return (tx.groupBy(F.col("product_category").alias("category"))
            .agg(to_money(F.sum(cents("total_amount"))).alias("total_sales")))


def totals_per_day(tx: DataFrame, time_col: Column | None = None) -> DataFrame:
    """Total sales per UTC calendar day of ``time_col`` (sale time by default)."""
    return (tx.groupBy(F.to_date(_time(time_col)).alias("transaction_date"))
            .agg(to_money(F.sum(cents("total_amount"))).alias("total_sales")))


def totals_per_month(tx: DataFrame, time_col: Column | None = None) -> DataFrame:
    """Total sales per calendar (year, month) of ``time_col``."""
    t = _time(time_col)
    return (tx.groupBy(F.year(t).cast("int").alias("year"), F.month(t).cast("int").alias("month"))
            .agg(to_money(F.sum(cents("total_amount"))).alias("total_sales")))


def totals_per_month_of_year(tx: DataFrame, time_col: Column | None = None,
                             order_cols: list[str] = ARRIVAL_ORDER) -> DataFrame:
    """Month-of-year totals: one total per month number, all years
    merged, labelled with the year of the earliest-arriving row of that month.
    """
    t = _time(time_col)
    keyed = tx.select(F.month(t).cast("int").alias("month"), F.year(t).cast("int").alias("year"),
                      cents("total_amount").alias("amount"), *order_cols)
    return (keyed.groupBy("month")
            .agg(F.min_by("year", F.struct(*order_cols)).alias("first_year"),
                 to_money(F.sum("amount")).alias("total_sales"))
            .select("first_year", "month", "total_sales"))


def totals_per_day_and_currency(tx: DataFrame, time_col: Column | None = None) -> DataFrame:
    """Sales and transaction count per UTC day and currency code.

    Amounts in different currencies are never converted, so this is the
    split behind every mixed-currency total.  Codes are compared trimmed and
    upper-cased (``usd`` and ``USD `` are one currency); a missing code is
    its own group.
    """
    code = F.upper(F.trim(F.col("currency")))
    return (tx.groupBy(F.to_date(_time(time_col)).alias("transaction_date"), code.alias("currency"))
            .agg(to_money(F.sum(cents("total_amount"))).alias("total_sales"),
                 F.count(F.lit(1)).alias("transactions")))


def daily_category_sums(tx: DataFrame, time_col: Column | None = None) -> DataFrame:
    """Decimal sales per (UTC date, category): the state behind cumulative totals."""
    return (tx.groupBy(F.to_date(_time(time_col)).alias("transaction_date"),
                       F.col("product_category").alias("category"))
            .agg(F.sum(cents("total_amount")).alias("day_sum")))


def cumulate_daily_sums(daily: DataFrame) -> DataFrame:
    """Running total per category over its dates, from decimal daily sums.

    The window runs over one row per (date, category), which the time span
    bounds, not the number of transactions.
    """
    w = (Window.partitionBy("category").orderBy("transaction_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(
        "transaction_date", "category",
        to_money(F.col("day_sum")).alias("day_sales"),
        to_money(F.sum("day_sum").over(w)).alias("total_sales"))


def cumulative_category_sales(tx: DataFrame, time_col: Column | None = None) -> DataFrame:
    """For each category and each date with a sale: that day's sales and the
    category's running total up to and including that date."""
    return cumulate_daily_sums(daily_category_sums(tx, time_col))


def running_totals(tx: DataFrame, key_cols: list[Column], key_names: list[str],
                   order_cols: list[str] = ARRIVAL_ORDER,
                   slice_seconds: int = RUNNING_SLICE_SECONDS) -> DataFrame:
    """``running_sums`` with the sum returned as the double ``running_total``."""
    sums = running_sums(tx, key_cols, key_names, order_cols, slice_seconds)
    return sums.select("partition", "offset", *key_names, to_money("running_sum").alias("running_total"))


def running_sums(tx: DataFrame, key_cols: list[Column], key_names: list[str],
                 order_cols: list[str] = ARRIVAL_ORDER,
                 slice_seconds: int = RUNNING_SLICE_SECONDS) -> DataFrame:
    """Per-row running sum of ``total_amount`` within each key, in arrival order.

    The first ``order_cols`` entry must be a timestamp.  Rows are cut into
    time slices of ``slice_seconds``; one window sums within (key, slice) and
    a second, over one row per (key, slice), gives each slice the total of
    all earlier slices.  A key holding a third of all rows is thus spread over
    its slices instead of landing in one task.

    Both windows and the join use the same non-nullable grouping columns
    (the key's text and a null flag), so the rows are shuffled once, the
    slice sums reuse that shuffle, and the join needs no further exchange.

    Returns partition, offset, the key columns and the decimal running_sum.
    """
    slice_micros = slice_seconds * 1_000_000
    key_types = tx.select(*[c.alias(n) for c, n in zip(key_cols, key_names)]).schema
    group_cols, group_keys = [], []
    for c, n in zip(key_cols, key_names):
        group_cols += [F.coalesce(c.cast("string"), F.lit("")).alias(f"_key_{n}"),
                       c.isNull().alias(f"_null_{n}")]
        group_keys += [f"_key_{n}", f"_null_{n}"]
    rows = tx.select(
        *group_cols,
        F.coalesce(F.floor(F.unix_micros(F.col(order_cols[0]).cast("timestamp")) / slice_micros),
                   F.lit(0)).alias("_slice"),
        cents("total_amount").alias("_amount"),
        *order_cols)
    slice_keys = group_keys + ["_slice"]
    in_slice = Window.partitionBy(*slice_keys).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = rows.withColumn("_within", F.sum("_amount").over(in_slice))
    # A slice's sum is its last running value, taken from ``within`` so both
    # branches share one shuffle of ``rows``.
    slices = within.groupBy(*slice_keys).agg(
        F.max_by("_within", F.struct(*order_cols)).alias("_slice_sum"))
    earlier = Window.partitionBy(*group_keys).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    before = slices.select(*slice_keys,
                           F.coalesce(F.sum("_slice_sum").over(earlier), F.lit(0)).alias("_before"))
    keys_out = [F.when(~F.col(f"_null_{f.name}"), F.col(f"_key_{f.name}").cast(f.dataType)).alias(f.name)
                for f in key_types.fields]
    return (within.join(before, slice_keys)
            .select("partition", "offset", *keys_out,
                    (F.col("_before") + F.col("_within")).alias("running_sum")))
