"""Counts against a plain version, and votes weighed without labels."""

import os
import re
from collections import Counter

from compare import data_dir
from pyspark.sql import functions as F

from shopstream.llm import quality_rules, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {j for i, window in enumerate(windows) if often[window] > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_a_plain_version(spark):
    texts = [None, "", " \n\t", "one", "a b c d e a b c d e", "a a a a a a a", "x\n\nx\n x\nx ", "日本 語　文\x0b字", "# $ | <b>", "a b c d\na b c d e f a b c d e",
             " ".join(f"w{i % 997}" for i in range(200_000)), "é" * 100_000]
    docs = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "doc_id int, text string, `of` int")
    measured = quality_rules.measure(docs)
    assert measured.columns == ["doc_id", "text", "of", *quality_rules.COUNTS, "votes"]
    assert {r["doc_id"]: tuple(r[c] for c in quality_rules.COUNTS) for r in measured.collect()} == {i: counts(t) for i, t in enumerate(texts)}


def test_rules_are_weighed_by_agreement(spark):
    """Rules 0 to 2 tell bad texts apart; the last one fails at random and must not decide."""
    bad, rule = F.col("id") % 10 == 0, lambda i: F.when(F.xxhash64("id", F.lit(i)) % 10 == 0, ~F.col("bad")).otherwise(F.col("bad"))
    texts = spark.range(5000).withColumn("bad", bad)
    votes = [~rule(i) for i in range(3)] + [F.lit(None).cast("boolean")] * (len(quality_rules.RULES) - 4) + [F.xxhash64("id", F.lit(9)) % 2 == 0]
    judged = quality_rules.judge(texts.withColumn("votes", F.array(*votes)))
    wrong = judged.where((F.col("quality") < 0.5) != F.col("bad")).count()
    assert wrong < 0.05 * 5000


def test_labelled_documents(spark):
    """No label is used, yet most bad documents go and good ones stay."""
    tables = data_dir("sf0.01")
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet")).select("doc_id", F.col("quality").alias("label"))
    shares = queries.document_quality(spark, tables).join(labels, "doc_id").groupBy("label").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r["label"]: r["kept"] for r in shares.collect()}
    assert kept[1] > 0.95 and kept[0] < 0.1


def test_no_documents(spark):
    assert quality_rules.judge(quality_rules.measure(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
