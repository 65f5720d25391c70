"""Keyed Parquet tables written by upsert."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.sinks.keyed_table import KeyedTable

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.DoubleType()),
                       T.StructField("note", T.StringType())])


def table(spark, path):
    return KeyedTable(spark, path, SCHEMA, ["k"])


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def content(t):
    return sorted(tuple(r) for r in t.read().collect())


def test_create_if_absent_keeps_existing_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    t = table(spark, path).create_if_absent(frame(spark, [("a", 1.0, "x")]))
    assert content(t) == [("a", 1.0, "x")]
    table(spark, path).create_if_absent(frame(spark, [("b", 2.0, "y")]))
    assert content(t) == [("a", 1.0, "x")]


def test_empty_table(spark, scratch_dir):
    t = table(spark, os.path.join(scratch_dir, "t")).create_if_absent()
    assert content(t) == []
    t.upsert(frame(spark, [("a", 1.0, None)]))
    assert content(t) == [("a", 1.0, None)]


def test_upsert_replaces_all_columns_and_is_idempotent(spark, scratch_dir):
    t = table(spark, os.path.join(scratch_dir, "t")).create_if_absent(
        frame(spark, [(f"k{i}", float(i), "old") for i in range(20)]))
    load = frame(spark, [("k3", 30.0, None), ("k7", 70.0, "new"), ("n1", 1.5, "new")])
    t.upsert(load)
    once = content(t)
    t.upsert(load)
    assert content(t) == once
    expected = sorted([(f"k{i}", float(i), "old") for i in range(20) if i not in (3, 7)]
                      + [("k3", 30.0, None), ("k7", 70.0, "new"), ("n1", 1.5, "new")])
    assert once == expected


def test_newest_arrival_wins_whatever_the_order_of_loads(spark, scratch_dir):
    t = table(spark, os.path.join(scratch_dir, "t")).create_if_absent(frame(spark, [("a", 0.0, "old")]))
    arrived = "k string, v double, note string, message_ts timestamp, partition int, offset long"
    newer = spark.createDataFrame([("a", 2.0, "newer", datetime(2024, 1, 2), 0, 5)], arrived)
    older = spark.createDataFrame([("a", 1.0, "older", datetime(2024, 1, 1), 3, 9), ("b", 1.0, None, datetime(2024, 1, 1), 3, 8)], arrived)
    t.upsert(newer)
    t.upsert(older)
    assert content(t) == [("a", 2.0, "newer"), ("b", 1.0, None)]
    t.compact()
    assert content(t) == [("a", 2.0, "newer"), ("b", 1.0, None)]
    t.upsert(older)
    assert content(t) == [("a", 2.0, "newer"), ("b", 1.0, None)]


def test_failed_write_loses_nothing_and_can_be_repeated(spark, scratch_dir):
    t = table(spark, os.path.join(scratch_dir, "t")).create_if_absent(frame(spark, [(f"k{i}", float(i), "old") for i in range(50)]))
    before = content(t)
    load = spark.range(0, 8, 1, 8).select(F.concat(F.lit("k"), "id").alias("k"), F.lit(-1.0).alias("v"), F.lit("new").alias("note"))
    broken = load.withColumn("note", F.when(F.col("k") == "k7", F.raise_error(F.lit("lost"))).otherwise(F.col("note")))
    with pytest.raises(Exception, match="lost"):
        t.upsert(broken)
    assert content(t) == before
    t.upsert(load)
    assert len(content(t)) == 50 and sum(r[1] == -1.0 for r in content(t)) == 8
    assert len([f for _, _, files in os.walk(t.path) for f in files if f.endswith(".parquet")]) >= 8


ARRIVED = "k string, v double, note string, message_ts timestamp, partition int, offset long"


def test_a_load_without_arrival_corrects_what_is_stored(spark, scratch_dir):
    t = table(spark, os.path.join(scratch_dir, "t")).create_if_absent()
    t.upsert(spark.createDataFrame([("a", 1.0, "message", datetime(2024, 1, 1), 0, 1), ("b", 1.0, None, datetime(2024, 1, 1), 0, 2)], ARRIVED))
    t.upsert(frame(spark, [("a", 2.0, "corrected")]))
    assert content(t) == [("a", 2.0, "corrected"), ("b", 1.0, None)]
    t.upsert(spark.createDataFrame([("a", 3.0, "later message", datetime(2024, 1, 2), 0, 3)], ARRIVED))
    assert content(t) == [("a", 3.0, "later message"), ("b", 1.0, None)]


@pytest.mark.parametrize("compact", [False, True])
def test_deleted_keys_are_gone_until_loaded_again(spark, scratch_dir, compact):
    t = table(spark, os.path.join(scratch_dir, "t")).create_if_absent(frame(spark, [("a", 1.0, "x"), ("b", 1.0, "y"), ("c", 1.0, "z")]))
    t.upsert(frame(spark, [("a", None, None), ("b", 2.0, "kept"), ("never there", None, None)]), delete=F.col("v").isNull())
    if compact:
        t.compact()
        assert t.stored_rows() == 2
    assert content(t) == [("b", 2.0, "kept"), ("c", 1.0, "z")]
    t.upsert(spark.createDataFrame([("a", 5.0, "back", datetime(2020, 1, 1), 0, 1)], ARRIVED))
    assert content(t) == [("a", 5.0, "back"), ("b", 2.0, "kept"), ("c", 1.0, "z")]


def test_compaction_keeps_every_row_and_removes_the_rest(spark, scratch_dir):
    t = table(spark, os.path.join(scratch_dir, "t")).create_if_absent()
    for i in range(5):
        t.upsert(frame(spark, [("a", float(i), "often"), (f"k{i}", 1.0, None)]))
    before, stored = content(t), t.stored_rows()
    assert stored == 10 and t.loads() == 5
    assert t.compact() == []
    assert content(t) == before and t.stored_rows() == len(before) == 6 and t.loads() == 0
    files = sorted(os.walk(t.path))
    t.compact()
    assert sorted(os.walk(t.path)) == files


def test_interrupted_compaction_leaves_the_table_as_it_was(spark, scratch_dir, monkeypatch):
    t = table(spark, os.path.join(scratch_dir, "t")).create_if_absent(frame(spark, [("a", 1.0, "x"), ("b", 1.0, "y")]))
    t.upsert(frame(spark, [("a", 2.0, "new")]))
    broken = KeyedTable(spark, t.path, SCHEMA, ["k"])
    whole = broken._newest()
    monkeypatch.setattr(broken, "_newest", lambda: whole.withColumn("note", F.when(F.col("k") == "b", F.raise_error(F.lit("stopped"))).otherwise(F.col("note"))))
    with pytest.raises(Exception, match="stopped"):
        broken.compact()
    assert content(t) == [("a", 2.0, "new"), ("b", 1.0, "y")]
    t.upsert(frame(spark, [("b", 3.0, "later")]))
    t.compact()
    assert content(t) == [("a", 2.0, "new"), ("b", 3.0, "later")] and t.stored_rows() == 2


def test_folders_of_other_processes_are_left_to_the_caller(spark, scratch_dir, monkeypatch):
    t = table(spark, os.path.join(scratch_dir, "t")).create_if_absent(frame(spark, [("a", 1.0, "x")]))
    monkeypatch.setattr("shopstream.sinks.keyed_table._own_generations", set())
    t.upsert(frame(spark, [("a", 2.0, "y")]))
    assert [os.path.basename(folder) for folder in t.compact()] == ["generation=0"]
    assert content(t) == [("a", 2.0, "y")] and t.stored_rows() == 3
