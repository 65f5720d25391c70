"""Join of documents by the Jaccard similarity of their word n-grams.

MinHash signatures are cut into bands; documents that agree on a band are
candidates.  Candidates form groups, and within a group every pair is verified on
the full n-gram sets.  Copies of a text count as one text with a weight, so they
cost nothing.  A large group is dealt out as pairs of blocks of bounded size, so
no task holds it whole; a task returns one row per text with its number of links,
never the links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.components import components
from shopstream.llm.stored import stored
from shopstream.llm.words import find_words, hash_ngrams, hash_words, mix, text_slices

#: Bounds of a block: texts, and n-grams of all its texts.
BLOCK_TEXTS, BLOCK_GRAMS = 1024, 1 << 20


def choose_bands(similarity: float, recall: float, hashes: int = 128) -> tuple[int, int]:
    """(bands, rows): the most selective banding of at most ``hashes`` values that
    finds a pair of the given similarity with at least the given probability."""
    for rows in range(hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - min(similarity**rows, 1 - 1e-12)))
        if bands * rows <= hashes:
            return bands, rows
    return hashes, 1


def band_hashes(grams: np.ndarray, first: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One value per text and band; every text needs an n-gram."""
    result = np.empty((len(first) - 1, bands), np.uint64)
    factors = np.random.default_rng(11).integers(1, 2**63, (bands, rows), dtype=np.uint64) | np.uint64(1)
    for band in range(bands):
        value = np.full(len(first) - 1, band + 1, np.uint64)
        for factor in factors[band]:
            low = np.minimum.reduceat((grams * factor) >> np.uint64(16), first[:-1])
            value = mix(value * np.uint64(0x9E3779B97F4A7C15) + low)
        result[:, band] = value
    return result


def _grams(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = find_words(data, offsets)
    return hash_ngrams(hash_words(data, starts, ends), first, n)


def signatures(texts: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """(text_hash, grams, bands) of each text with a word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch):
                grams, first = _grams(data, offsets, n)
                sizes = np.diff(first)
                full = np.flatnonzero(sizes)
                if len(full):
                    values = band_hashes(grams, np.append(first[full], len(grams)), bands, rows).view(np.int64)
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, bands), pa.int32()), pa.array(values.ravel()))
                    yield pa.RecordBatch.from_arrays([batch.column("text_hash").take(pa.array(full + row)), pa.array(sizes[full]), lists],
                                                     names=["text_hash", "grams", "bands"])

    return texts.mapInArrow(run, "text_hash long, grams long, bands array<long>")


def count_links(table: pa.Table, similarity: float) -> pa.Table:
    """Links and connected parts within one block, or between two blocks."""
    ids, weights, blocks = (table.column(c).to_numpy() for c in ("text_hash", "copies", "block"))
    sets = [np.frombuffer(x, np.uint64) for x in table.column("grams").to_pylist()]
    sizes = np.array([len(x) for x in sets])
    _, gram, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(gram, kind="stable")]
    begin = np.cumsum(shared) - shared
    ends = np.cumsum(sizes)
    between = blocks.min() != blocks.max()
    linked = np.zeros((len(sets), len(sets)), bool)
    for i in range(len(sets)):
        own = gram[ends[i] - sizes[i]:ends[i]]
        own = own[shared[own] > 1]
        lengths = shared[own]
        places = np.repeat(begin[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(owner[places], minlength=len(sets))
        linked[i] = common >= similarity * (sizes + sizes[i] - common) - 1e-9
        linked[i, i] = False
        if between:
            linked[i, blocks == blocks[i]] = False
    links = linked @ weights
    root, left = ids.copy(), np.ones(len(ids), bool)
    for i in np.argsort(ids):
        if left[i]:
            part = np.zeros(len(ids), bool)
            edge = part.copy()
            edge[i] = True
            while edge.any():
                part |= edge
                edge = linked[edge].any(0) & ~part
            root[part], left = ids[i], left & ~part
    return pa.table({"text_hash": ids, "links": links.astype(np.int64), "root": root})


def link_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, similarity: float = 0.8,
                   recall: float = 0.995) -> DataFrame:
    """Add ``class_id`` and ``n_links`` to ``docs``.

    Documents are linked if the Jaccard similarity of their sets of ``n`` successive
    words is at least ``similarity`` (a shorter text is one run of its words).
    ``n_links`` counts the other documents linked directly, copies included;
    ``class_id`` is the smallest key reachable by links.  A null text, or one
    without words, links with nothing and is its own class.  Repeated rows are
    documents of their own; columns of these names are replaced; an empty table
    stays empty.  Texts are told apart by 64-bit fingerprints.
    """
    names = [c for c in docs.columns if c not in ("class_id", "n_links")]
    docs = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), F.xxhash64(F.col(text)).alias("text_hash"))
    rows = docs.select(F.col("row")[key].alias("key"), F.col("row")[text].alias("text"), "text_hash").where("text IS NOT NULL")
    bands, band_rows = choose_bands(similarity, recall)
    signed = stored(signatures(rows.select("text_hash", "text"), n, bands, band_rows), "ngram-signatures")

    banded = signed.select("text_hash", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("text_hash").alias("centre"), F.max("text_hash").alias("last")).where("centre < last")
    groups = components(banded.join(buckets, "band").select(F.col("text_hash").alias("a"), F.col("centre").alias("b")).where("a <> b"))

    copies = signed.groupBy("text_hash").agg(F.count("*").alias("copies"), F.first("grams").alias("size"))
    holders = rows.groupBy("text_hash").agg(F.min("key").alias("holder"))
    members = stored(groups.join(copies, groups["id"] == copies["text_hash"]).join(holders, "text_hash")
                     .select("text_hash", F.col("component").alias("grp"), "copies", "size", "holder"), "ngram-groups")
    blocks = members.groupBy("grp").agg(F.ceil(F.greatest(F.sum("size") / BLOCK_GRAMS, F.count("*") / BLOCK_TEXTS)).cast("int").alias("blocks"))
    placed = members.join(blocks, "grp").withColumn("block", F.pmod(F.xxhash64(F.lit(1), "text_hash"), "blocks").cast("int"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["text_hash", "grp", "copies", "blocks", "block"]
        for batch in batches:
            for row, end, data, offsets in text_slices(batch):
                grams, first = _grams(data, offsets, n)
                found = [np.unique(grams[a:b]).tobytes() for a, b in zip(first, first[1:])]
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(found, pa.binary())], names=[*names, "grams"])

    # the table of members is written, so Spark knows its size and chooses the join by it
    rows = rows.join(members.select("text_hash"), "text_hash", "left_semi")
    # one row per text: its first holder has it, and repeated rows of that holder go
    one_each = rows.join(placed, "text_hash").where(F.col("key").eqNullSafe(F.col("holder"))) \
        .select("text_hash", "text", "grp", "copies", "blocks", "block", "key").dropDuplicates(["text_hash", "key"])
    paired = one_each.select("text_hash", "text", "grp", "copies", "blocks", "block") \
        .mapInArrow(sets, "text_hash long, grp long, copies long, blocks int, block int, grams binary") \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    counted = stored(paired.groupBy("grp", "blocks", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).applyInArrow(
        lambda key, table: count_links(table, similarity).append_column("blocks", pa.array([key[1].as_py()] * table.num_rows, pa.int32())),
        "text_hash long, links long, root long, blocks int"), "ngram-links")

    split = components(counted.where("blocks > 1").select(F.col("text_hash").alias("a"), F.col("root").alias("b")))
    parts = counted.where("blocks = 1").select(F.col("text_hash").alias("id"), F.col("root").alias("component")).union(split)
    totals = counted.groupBy("text_hash").agg(F.sum("links").alias("links"))
    known = members.join(parts, members["text_hash"] == parts["id"]).select("text_hash", "component", "holder")
    smallest = known.groupBy("component").agg(F.min("holder").alias("smallest"))
    near = known.join(smallest, "component").select("text_hash", "smallest").join(totals, "text_hash")
    every = copies.join(holders, "text_hash").join(near, "text_hash", "left").select(
        "text_hash", F.coalesce("smallest", "holder").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return docs.join(every, "text_hash", "left").select(
        *(F.col("row")[c].alias(c) for c in names), F.coalesce("class_id", F.col("row")[key]).alias("class_id"),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"))
