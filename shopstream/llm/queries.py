"""The operators applied to whole stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import (bpe, cap_filters, language_id, line_dedup, ngram_join, packing, passage_dedup, pii,
                            quality_rules, secret_scan, spans, tokenizer, topk_search)
from shopstream.llm.stored import stored
from shopstream.sources.tables import read_table


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of its text."""
    file = tokenizer.default_file()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, file).drop("text").select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    return bpe.decode(encoded, file).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded_text", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; a checksum for each piece."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer.default_file(), window=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by shape, a digest of those spans, and all spans."""
    found = secret_scan.scan(read_table(spark, tables_dir, "documents"))
    return _span_digest(found, "secrets", ["assign", "access", "hex"])


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the identifiers' spans, and all spans."""
    found = pii.sanitise(read_table(spark, tables_dir, "documents"))
    return _span_digest(found, "private", pii.KINDS)


def _span_digest(found: DataFrame, column: str, kinds: list[str]) -> DataFrame:
    base = F.filter(column, lambda span: span["kind"].isin(kinds))
    counts = [spans.count(column, kind).alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(spans.listed(base), 256).alias("base_sha256"), spans.listed(F.col(column)).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", language_id.held_out(F.col("doc_id")))
    model = language_id.train(docs.where("doc_id IS NOT NULL AND NOT held_out"))
    found = language_id.identify(docs.select("doc_id", "text", "held_out"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document, by shared runs of five words."""
    return ngram_join.link_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "class_id", "n_links")


def near_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many lines it has and which of them repeat lines kept elsewhere."""
    return line_dedup.deduplicate(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine similarity of 0.95 or more."""
    return cap_filters.link_vectors(read_table(spark, tables_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, by integer inner product."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, tables_dir, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("values"))
    return topk_search.search(vectors, F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of documents of 50 words or more that also stand in another document."""
    found = passage_dedup.repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.withColumnRenamed("other", "other_doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document, and whether it is kept: long enough, little repeated, and good by the weighed rules."""
    measured = stored(quality_rules.measure(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text"), "quality-counts")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return quality_rules.judge(measured).withColumn("base_failed", failed).select(
        "doc_id", *quality_rules.COUNTS, "base_failed", (~F.col("base_failed") & (F.col("quality") >= 0.5)).alias("kept"), "quality")
