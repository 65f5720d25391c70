"""Reading the topic: record shape to message columns, file globs, splits."""

import os

from messages import payload, record, records_df
from shopstream.sources.tables import single_file_glob
from shopstream.sources.topic import TOPIC_FILE_SCHEMA, messages_from_records, read_topic_table


def test_key_and_value_text(spark):
    rows = [record(payload(), 0, key=None), record(b"", 1), record(None, 2),
            record("café \U0001F3A7".encode(), 3, key=b"CU1"), record(payload(), 4, topic="other")]
    got = {r["offset"]: r for r in messages_from_records(records_df(spark, rows)).collect()}
    assert sorted(got) == [0, 1, 2, 3]
    assert got[0]["key_text"] is None and got[1]["value_text"] == "" and got[2]["value_text"] is None
    assert got[3]["value_text"] == "café \U0001F3A7" and got[3]["key_text"] == "CU1"


def test_single_file_glob_matches_only_that_file(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    records_df(spark, [record(payload(), 0)]).write.parquet(os.path.join(folder, "tx_messages.parquet"))
    records_df(spark, [record(payload(), 1)]).write.parquet(os.path.join(folder, "tx_messages_old.parquet"))
    path = single_file_glob(os.path.join(folder, "tx_messages.parquet"))
    assert spark.read.schema(TOPIC_FILE_SCHEMA).parquet(path).count() == 1


def test_topic_is_read_without_a_shuffle(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    records_df(spark, [record(payload(), i) for i in range(50)]).coalesce(1) \
        .write.parquet(os.path.join(folder, "tx_messages.parquet"))
    msgs = read_topic_table(spark, folder)
    assert msgs.rdd.getNumPartitions() == 1
    assert sorted(r["offset"] for r in msgs.collect()) == list(range(50))
