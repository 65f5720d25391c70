"""Preparation of a document corpus for training, stage by stage.

Each stage takes the documents that the one before it kept, as a written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import language_id, line_dedup, ngram_join, packing, pii, tokenizer
from shopstream.llm.stored import stored
from shopstream.sources.tables import read_table


def _with_text(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, with the number of characters of the present text."""
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(like.schema["n_chars"].dataType))
    return docs.select(like.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, for which no language can be told."""
    model = language_id.train(docs.where(~language_id.held_out(F.col("doc_id"))))
    return language_id.identify(docs, model).where(F.col("lang_pred") != language_id.UNKNOWN).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each kind of near-duplicate lines; drop documents that had no others."""
    lines = line_dedup.deduplicate(docs)
    kept = lines.withColumn("text", line_dedup.without_dropped())
    return _with_text(kept.where((F.size("dropped_lines") == 0) | (F.trim("text") != "")), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    linked = ngram_join.link_documents(docs)
    return linked.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(docs.columns).distinct()


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data; every document stays."""
    return _with_text(pii.sanitise(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 1024, as pieces of documents with their places."""
    return packing.pack(docs, tokenizer.default_file(), window=1024)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, sf_dir), f"corpus-stage-{number}")
    return docs
