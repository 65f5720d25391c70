"""Each stage of the corpus pipeline on a small table, and all of them in turn.

All texts and addresses are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_hash string"  # the last clashes with a name used inside
SPOKEN = {"en": "the house and garden with this water that every people would have known from other towns".split(),
          "de": "das Haus und der Garten mit diesem Wasser das alle Leute sonst nur aus anderen Orten kannten".split()}


def prose(seed, lang, count=60):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(SPOKEN[lang]) + chosen.choice(["", "", "s", "n"]) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    shared = "This very line stands in several of the documents here."
    texts = [(i, prose(i, lang), lang) for i, lang in enumerate(["en", "de"] * 5)]
    texts += [(20, texts[0][1], "en"), (21, texts[0][1] + " end", "en"), (22, f"{prose(22, 'en')}\n{shared}", "en"),
              (23, f"{prose(23, 'en')}\n{shared}", None), (24, f"{prose(24, 'de')} x.y@z.org", "de"), (25, "12 34", "en"),
              (26, "", "en"), (27, None, "de"), (None, prose(28, "en"), None), (24, f"{prose(24, 'de')} x.y@z.org", "de")]
    return spark.createDataFrame([(i, t, lang, None, None if t is None else len(t), "own") for i, t, lang in texts], SCHEMA).cache()


def texts(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_documents_without_letters_go(spark, docs):
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert texts(kept) == [x for x in texts(docs) if x[0] not in (25, 26, 27)]


def test_repeated_lines_go_and_the_first_stays(spark, docs):
    kept = pipeline.drop_repeated_lines(spark, docs, "")
    found = dict(texts(kept))
    assert kept.columns == docs.columns and {r["text_hash"] for r in kept.collect()} == {"own"}
    assert "several of the documents" in found[22] and found[23] == prose(23, "en")
    assert 20 not in found and 21 not in found and found[0] == prose(0, "en")  # their only line repeats that of document 0
    assert all(r["n_chars"] == len(r["text"]) for r in kept.collect() if r["text"] is not None)


def test_lines_alike_within_a_mixed_bucket_go(spark, monkeypatch):
    one_band = lambda lines: lines.withColumn("bands", F.array(F.lit(1).cast("long")))
    monkeypatch.setattr(pipeline.line_dedup, "band_values", one_band)
    subjects = ["gardens in spring", "rivers after rain", "a long bridge", "winter nights", "old machines", "the first train"]
    rows = [(2 * i + k, f"{subject}: {subject} were all they wrote about{end}") for i, subject in enumerate(subjects) for k, end in enumerate([".", "!"])]
    kept = pipeline.drop_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 4, 6, 8, 10]


def test_one_of_near_duplicates_stays(spark, docs):
    kept = texts(pipeline.keep_one_of_near_duplicates(spark, docs, ""))
    assert kept == sorted({x for x in texts(docs) if x[0] not in (20, 21)}, key=str)


def test_personal_data_goes_and_documents_stay(spark, docs):
    clean = pipeline.remove_personal_data(spark, docs, "")
    assert texts(clean) == sorted(((i, t and t.replace("x.y@z.org", "<email>")) for i, t in texts(docs)), key=str)


def test_all_stages_in_turn(spark, docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    pieces = pipeline.run(spark, scratch_dir).collect()
    assert {p["doc_id"] for p in pieces} == {*range(10), 22, 23, 24, None}
    assert all(p["length"] * 4 == len(p["token_ids"]) for p in pieces)


def test_stages_take_an_empty_table(spark, docs):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
