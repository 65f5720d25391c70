"""Sales operators on the eight golden deliveries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from golden import golden_records
from messages import messages_df
from shopstream.functions.dates import sale_date
from shopstream.operators import sales
from shopstream.operators.decode import decode_transactions
from shopstream.operators.latest import latest_transactions
from shopstream.session import ensure_utc

D = dt.date


@pytest.fixture(scope="module")
def tx(spark):
    ensure_utc(spark)
    return decode_transactions(messages_df(spark, golden_records())).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_category_totals(tx):
    assert rows(sales.category_totals(tx), "category", "total_sales") == [
        ("electronic", 118.5), ("fashion", 61.75), ("grocery", 2.0)]


def test_latest_per_id(tx):
    latest = latest_transactions(tx)
    assert latest.count() == 7
    assert latest.agg(F.sum("total_amount")).first()[0] == pytest.approx(162.0)
    assert latest.where("transaction_id = 't2'").first()["total_amount"] == 40.5


def test_running_category_totals(tx):
    out = sales.running_totals(tx, [F.col("product_category")], ["category"])
    assert [r["running_total"] for r in out.orderBy("offset").collect()] == [
        100.0, 20.25, 110.5, 4.0, 60.75, 2.0, 118.5, 61.75]


def test_running_totals_across_slices(tx):
    """One-second slices put every message in its own slice."""
    out = sales.running_totals(tx, [F.col("product_category")], ["category"], slice_seconds=1)
    assert [r["running_total"] for r in out.orderBy("offset").collect()] == [
        100.0, 20.25, 110.5, 4.0, 60.75, 2.0, 118.5, 61.75]


def test_cumulative_by_sale_time(tx):
    got = rows(sales.cumulative_category_sales(tx), "category", "transaction_date", "total_sales")
    assert got == [
        ("electronic", D(2023, 12, 31), 110.5), ("electronic", D(2025, 1, 15), 118.5),
        ("fashion", D(2023, 12, 31), 60.75), ("fashion", D(2024, 1, 1), 61.75),
        ("grocery", D(2024, 1, 1), 4.0), ("grocery", D(2024, 2, 29), 2.0)]


def test_cumulative_by_arrival(tx):
    got = rows(sales.cumulative_category_sales(tx, F.col("message_ts")),
               "category", "transaction_date", "total_sales")
    assert got == [
        ("electronic", D(2023, 12, 31), 100.0), ("electronic", D(2024, 1, 1), 110.5),
        ("electronic", D(2025, 1, 15), 118.5), ("fashion", D(2023, 12, 31), 20.25),
        ("fashion", D(2024, 1, 1), 60.75), ("fashion", D(2025, 1, 15), 61.75),
        ("grocery", D(2024, 1, 1), 4.0), ("grocery", D(2024, 2, 29), 2.0)]


def test_day_totals(tx):
    assert rows(sales.totals_per_day(tx), "transaction_date", "total_sales") == [
        (D(2023, 12, 31), 171.25), (D(2024, 1, 1), 5.0), (D(2024, 2, 29), -2.0), (D(2025, 1, 15), 8.0)]
    assert rows(sales.totals_per_day(tx, F.col("message_ts")), "transaction_date", "total_sales") == [
        (D(2023, 12, 31), 120.25), (D(2024, 1, 1), 55.0), (D(2024, 2, 29), -2.0), (D(2025, 1, 15), 9.0)]


def test_month_totals(tx):
    assert rows(sales.totals_per_month(tx), "year", "month", "total_sales") == [
        (2023, 12, 171.25), (2024, 1, 5.0), (2024, 2, -2.0), (2025, 1, 8.0)]
    assert rows(sales.totals_per_month(tx, F.col("message_ts")), "year", "month", "total_sales") == [
        (2023, 12, 120.25), (2024, 1, 55.0), (2024, 2, -2.0), (2025, 1, 9.0)]


def test_month_of_year_by_arrival(tx):
    got = rows(sales.totals_per_month_of_year(tx, F.col("message_ts")), "first_year", "month", "total_sales")
    assert got == [(2023, 12, 120.25), (2024, 1, 64.0), (2024, 2, -2.0)]


def test_grand_totals_agree(tx):
    def total(df):
        return round(df.agg(F.sum("total_sales")).first()[0], 2)
    assert total(sales.category_totals(tx)) == total(sales.totals_per_day(tx)) \
        == total(sales.totals_per_month(tx)) == total(sales.totals_per_month_of_year(tx)) == 182.25


def test_sale_date_falls_back_to_message_time(spark):
    from golden import UTC
    from messages import payload, record
    ensure_utc(spark)
    msg = record(payload(transactionDate=None), 0, ts=dt.datetime(2024, 3, 1, 23, 0, tzinfo=UTC))
    tx = decode_transactions(messages_df(spark, [msg]))
    assert tx.select(sale_date().alias("d")).first()["d"] == D(2024, 3, 1)


def test_sales_per_currency(spark):
    from messages import payload, record
    ensure_utc(spark)
    values = [payload(currency="usd", totalAmount=1.25), payload(currency="USD ", totalAmount=2.0),
              payload(currency="GBP", totalAmount=3.0), payload(currency=None, totalAmount=4.0)]
    tx = decode_transactions(messages_df(spark, [record(v, i) for i, v in enumerate(values)]))
    got = rows(sales.totals_per_day_and_currency(tx).fillna("none", ["currency"]),
               "transaction_date", "currency", "total_sales", "transactions")
    day = D(2023, 12, 31)
    assert got == [(day, "GBP", 3.0, 1), (day, "USD", 3.25, 2), (day, "none", 4.0, 1)]


def test_ingest_time(tx):
    from shopstream.functions.dates import ingest_time
    row = tx.select(ingest_time().alias("a"), F.col("message_ts"), ingest_time(clock=True).alias("c")).first()
    assert row["a"] == row["message_ts"]
    assert abs((row["c"] - dt.datetime.now()).total_seconds()) < 600


def test_month_of_year_breaks_time_ties_by_position(spark):
    """Two messages in the same millisecond: the lower partition arrived first."""
    from golden import UTC
    from messages import payload, record
    ensure_utc(spark)
    same = dt.datetime(2024, 5, 1, 12, tzinfo=UTC)
    rows_ = [record(payload(transactionDate="2023-05-02", totalAmount=1.0), 7, partition=3, ts=same),
             record(payload(transactionDate="2024-05-02", totalAmount=2.0), 9, partition=1, ts=same)]
    tx = decode_transactions(messages_df(spark, rows_))
    assert rows(sales.totals_per_month_of_year(tx), "first_year", "month", "total_sales") == [(2024, 5, 3.0)]


def test_running_totals_keep_null_keys(spark):
    ensure_utc(spark)
    df = spark.createDataFrame(
        [(None, 1.0, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), 0, 0),
         (None, 2.0, dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc), 0, 1),
         ("a", 4.0, dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc), 0, 2)],
        "k string, total_amount double, message_ts timestamp, partition int, offset bigint")
    out = sales.running_totals(df, [F.col("k")], ["k"])
    assert rows(out, "offset", "k", "running_total") == [(0, None, 1.0), (1, None, 3.0), (2, "a", 4.0)]
