"""Day totals published once, whatever the split of the topic and after repeated micro-batches."""

import glob
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from compare import compare, data_dir, diff_rows
from messages import payload, record, records_df
from shopstream.plans import batch, streams, streams_sql
from shopstream.session import ensure_utc
from shopstream.sources.tables import table_path
from shopstream.sources.topic import TOPIC_FILE_SCHEMA, topic_file_stream
from shopstream.streaming.common import BATCH_COLUMN, await_query
from shopstream.streaming.final_days import final_days, final_days_stream


def run(spark, root):
    await_query(final_days_stream(topic_file_stream(spark, f"{root}/landing", max_files_per_trigger=1), f"{root}/out", f"{root}/checkpoint"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_topic_at_once(spark, scale):
    tables = data_dir(scale)
    assert compare(streams.stream_final_day_sales(spark, tables), tables, streams_sql.STREAM_FINAL_DAY_SALES_SQL) == []


def test_any_split_and_repeated_micro_batches(spark, scratch_dir):
    ensure_utc(spark)
    tables = data_dir("sf0.001")
    records = spark.read.schema(TOPIC_FILE_SCHEMA).parquet(table_path(tables, "tx_messages"))
    published = []
    for start, end in [("2000-01-01", "2024-02-10"), ("2024-02-10", "2024-02-12 07:00"), ("2024-02-12 07:00", "2024-11-05"), ("2024-11-05", "2100-01-01")]:
        records.where(F.col("timestamp").between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND"))) \
            .coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        run(spark, scratch_dir)
        # forget that the last micro-batch was finished, so that it is delivered again
        last = max(glob.glob(f"{scratch_dir}/checkpoint/commits/*"), key=lambda path: int(os.path.basename(path)))
        os.remove(last)
        os.remove(os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc"))
        before = {tuple(r) for r in final_days(spark, f"{scratch_dir}/out").read().collect()}
        run(spark, scratch_dir)
        published.append({tuple(r) for r in final_days(spark, f"{scratch_dir}/out").read().collect()})
        assert published[-1] == before
    assert all(earlier <= later for earlier, later in zip(published, published[1:])) and published[0]
    at_once = streams.stream_final_day_sales(spark, tables).collect()
    assert diff_rows([row[:-1] for row in published[-1]], [tuple(r) for r in at_once]) == []
    late = spark.read.parquet(f"{scratch_dir}/out/late_messages")
    waiting = spark.read.parquet(f"{scratch_dir}/checkpoint/open_days")
    counted = sum(row[2] for row in published[-1])
    assert counted + late.count() <= batch.accepted(spark, tables).count() and late.count() > 0 and waiting.count() > 0


def test_a_day_stays_open_until_a_message_after_its_closing_time(spark, scratch_dir):
    ensure_utc(spark)
    at = lambda *time: datetime(*time, tzinfo=timezone.utc)
    sale = payload(transactionDate="2024-01-01T12:00:00Z", totalAmount=5.0)
    rows = [record(sale, 0, ts=at(2024, 1, 1, 12)), record(sale, 1, ts=at(2024, 1, 3)), record(sale, 2, ts=at(2024, 1, 3, 0, 0, 1))]
    for count, row in enumerate(rows):
        records_df(spark, [row]).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        run(spark, scratch_dir)
        found = [tuple(r) for r in final_days(spark, f"{scratch_dir}/out").read().drop("transaction_date", BATCH_COLUMN).collect()]
        assert found == ([] if count < 2 else [(10.0, 2)])
    assert spark.read.parquet(f"{scratch_dir}/out/late_messages").count() == 1
