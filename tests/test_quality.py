"""Approximate and monitoring queries, checked against exact brute-force answers."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from plain_decoder import decode as plain_decode
from shopstream.functions.dates import sale_date
from shopstream.plans import batch


def test_distinct_customers_within_five_percent(spark):
    tables = data_dir("sf0.01")
    tx = batch.accepted(spark, tables)
    exact = {r[0]: r[1] for r in tx.groupBy(sale_date().alias("d"))
             .agg(F.count_distinct("customer_id")).collect()}
    got = {r["transaction_date"]: r["customers_estimate"]
           for r in batch.approx_daily_distinct_customers(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_lateness_quantiles_rank_error(spark):
    tables = data_dir("sf0.01")
    tx = batch.accepted(spark, tables).where(F.col("transaction_date").isNotNull())
    delays = {}
    for r in tx.select("product_category", (F.unix_micros("message_ts") - F.unix_micros("transaction_date"))
                       .alias("d")).collect():
        delays.setdefault(r[0], []).append(r[1] / 1e6)
    for r in batch.lateness_quantiles(spark, tables).collect():
        values = sorted(delays[r["product_category"]])
        n = len(values)
        assert r["n"] == n and r["max_delay"] == values[-1]
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = sum(v < r[col] for v in values)
            hi = sum(v <= r[col] for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_reject_rate_law(spark):
    tables = data_dir("odd")
    rows = batch.reject_rate_per_day(spark, tables).collect()
    assert all(r["messages"] == r["accepted"] + r["rejected"] + r["skipped"] for r in rows)
    statuses = [plain_decode(r["value"])[0]
                for r in pq.read_table(f"{tables}/tx_messages.parquet").to_pylist()]
    assert sum(r["rejected"] for r in rows) == statuses.count("rejected")
    assert sum(r["skipped"] for r in rows) == statuses.count("skipped")


def test_consumer_lag_brute_force(spark):
    tables = data_dir("sf0.001")
    msgs = pq.read_table(f"{tables}/tx_messages.parquet").to_pylist()
    offsets = [r for r in pq.read_table(f"{tables}/consumer_offsets.parquet").to_pylist()
               if r["topic"] == "shop_transactions"]
    partitions = {r["partition"] for r in msgs}
    groups = {r["group_id"] for r in offsets}
    committed = {(r["group_id"], r["partition"]): r["committed_offset"] for r in offsets}
    got = {(r["group_id"], r["partition"]): r for r in batch.consumer_lag(spark, tables).collect()}
    assert got.keys() == {(g, p) for g in groups for p in partitions}
    for (g, p), r in got.items():
        c = committed.get((g, p))
        assert r["committed_offset"] == c
        assert r["end_offset"] == max(m["offset"] for m in msgs if m["partition"] == p) + 1
        assert r["lag"] == sum(1 for m in msgs if m["partition"] == p and (c is None or m["offset"] >= c))


@pytest.mark.parametrize("scale", ["odd"])
def test_cumulative_last_row_equals_category_total(spark, scale):
    tables = data_dir(scale)
    last = {}
    for r in sorted(batch.cumulative_category_sales(spark, tables).collect(),
                    key=lambda r: r["transaction_date"]):
        last[r["category"]] = r["total_sales"]
    totals = {r["category"]: r["total_sales"] for r in batch.category_totals(spark, tables).collect()}
    assert last.keys() == totals.keys()
    for k in totals:
        assert last[k] == pytest.approx(totals[k], abs=1e-6)
