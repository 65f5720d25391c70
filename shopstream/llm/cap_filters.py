"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector falls into every filter whose direction it is
close to.  Directions are products of two random codebooks, one for each half of the
coordinates, so a few thousand codewords stand for millions of directions, and all
those over the threshold are listed from the scores of the halves.  Vectors that
share a filter are compared exactly.

The number of filters follows the number of vectors, so filters stay about equally
full.  Some vectors are close to few directions of a codebook, or to none, so there
are several independent ones, each with a rotation of its own: as many as it takes to
find nearly all of a sample of random pairs that are just similar enough.  Equal
vectors count as one with a weight; an over-full filter is dealt out as pairs of
blocks.  A task returns one row per vector, not per link, and a pair that shares
several filters counts in the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.components import components
from shopstream.llm.stored import stored

#: Vectors in a filter on average, filters of a codebook that a vector falls into on average, and vectors in a block.
FILTER_VECTORS, FILTERS_EACH, BLOCK_VECTORS = 256, 4, 1024
#: The share of sampled pairs to find, and their number.
RECALL, SAMPLE = 0.99, 2000


class Filters(NamedTuple):
    words: int  # codewords for each half
    least: float  # score from which a vector falls into a filter
    books: int  # independent codebooks


@lru_cache(maxsize=32)
def codebooks(dims: int, words: int, book: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation and unit codewords for each half of the rotated coordinates."""
    random = np.random.default_rng([dims, book])
    rotation = np.linalg.qr(random.standard_normal((dims, dims)))[0]
    halves = [random.standard_normal((words, size)) for size in (dims - dims // 2, dims // 2)]
    first, second = (half / np.maximum(np.linalg.norm(half, axis=1, keepdims=True), 1e-12) for half in halves)
    return rotation, first, second


def half_scores(vectors: np.ndarray, words: int, book: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores of each vector with the codewords of both halves."""
    rotation, first, second = codebooks(vectors.shape[1], words, book)
    turned = vectors @ rotation
    return turned[:, :first.shape[1]] @ first.T, turned[:, first.shape[1]:] @ second.T


def list_filters(vectors: np.ndarray, words: int, least: float, book: int) -> list[np.ndarray]:
    """For each unit vector, the sorted numbers of all filters of a codebook that hold it."""
    found = []
    for a, b in zip(*half_scores(vectors, words, book)):
        i, j = np.flatnonzero(a >= least - b.max()), np.flatnonzero(b >= least - a.max())
        x, y = np.nonzero(a[i][:, None] + b[j] >= least)
        found.append(np.sort(i[x] * words + j[y]) + book * words * words)
    return found


def sample_pairs(dims: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Random unit vectors, and for each another one at this cosine similarity."""
    random = np.random.default_rng(dims)
    unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)
    left, other = (unit(random.standard_normal((SAMPLE, dims))) for _ in range(2))
    across = unit(other - (other * left).sum(1, keepdims=True) * left)
    return left, unit(cosine * left + math.sqrt(max(0.0, 1 - cosine * cosine)) * across)


def plan_filters(dims: int, total: int, cosine: float) -> Filters:
    """Filters for ``total`` vectors that find ``RECALL`` of the sampled pairs."""
    share = min(0.25, FILTER_VECTORS / max(total, 1))
    words = math.ceil(math.sqrt(FILTERS_EACH / share))
    left, right = sample_pairs(dims, cosine)
    a, b = half_scores(left[:max(16, (1 << 23) // words**2)], words, 0)
    scores = (a[:, :512, None] + b[:, None, :512]).ravel()
    least = float(np.quantile(scores, 1 - share)) - 1e-9
    met, books = np.zeros(SAMPLE, bool), 0
    while met.mean() < RECALL:
        both = zip(list_filters(left, words, least, books), list_filters(right, words, least, books))
        met |= [len(np.intersect1d(x, y, assume_unique=True)) > 0 for x, y in both]
        books += 1
    return Filters(words, least, books)


def _unit(values: pa.Array) -> np.ndarray:
    vectors = values.flatten().to_numpy().astype(float).reshape(len(values), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def count_links(number: int, table: pa.Table, cosine: float) -> pa.Table:
    """Links whose first common filter is ``number``, and connected parts, within or between blocks."""
    table = table.combine_chunks()
    ids, copies, blocks = (table.column(c).to_numpy() for c in ("id", "copies", "block"))
    vectors = _unit(table.column("vector").chunk(0))
    linked = vectors @ vectors.T >= cosine
    np.fill_diagonal(linked, False)
    if blocks.min() != blocks.max():
        linked &= blocks[:, None] != blocks
    filters = table.column("filters").chunk(0)
    sizes = filters.value_lengths().to_numpy()
    flat, owner = filters.flatten().to_numpy(), np.repeat(np.arange(len(ids)), sizes)
    names, place = np.unique(flat[flat < number], return_inverse=True)
    earlier = np.zeros((len(ids), len(names)), np.float32)
    earlier[owner[flat < number], place] = 1
    links = (linked & (earlier @ earlier.T == 0)) @ copies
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
    return pa.table({"id": ids, "links": links.astype(np.int64), "root": root})


def link_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Vectors are linked if their cosine similarity is at least ``cosine``; all links
    reported hold, and almost all that hold are found.  ``component_id`` is the
    smallest key reachable, ``kept`` says whether it is the row's own.  Vectors that
    are null, zero, or hold null or non-finite components link with nothing.  Only
    vectors of the same length are compared.  Repeated rows link with each other;
    other columns are ignored; an empty table gives an empty result.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("key"), F.when(usable, F.col(vector)).alias("vector")).withColumn(
        "id", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    distinct = rows.where("id IS NOT NULL").groupBy("id", "vector").agg(F.count("*").alias("copies"), F.min("key").alias("holder"))
    sizes = distinct.groupBy(F.size("vector").alias("dims")).count().collect()
    plans = {r["dims"]: plan_filters(r["dims"], r["count"], cosine) for r in sizes}

    def filter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for dims in np.unique(lengths).tolist():
                same = batch.filter(pa.array(lengths == dims))
                for begin in range(0, same.num_rows, 2048):
                    part = same.slice(begin, 2048)
                    unit, (words, least, books) = _unit(part.column("vector")), plans[dims]
                    found = zip(*(list_filters(unit, words, least, book) for book in range(books)))
                    lists = pa.array([np.concatenate(x) + (dims << 40) for x in found], pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("id", "copies", "vector")), lists],
                                                     names=["id", "copies", "vector", "filters"])

    kind = rows.schema["vector"].dataType.simpleString()
    listed = stored(distinct.select("id", "copies", "vector").mapInArrow(
        filter_rows, f"id long, copies long, vector {kind}, filters array<long>"), "cap-filters")
    entries = listed.withColumn("filter", F.explode("filters"))
    blocks = entries.groupBy("filter").agg(F.count("*").alias("n")).where("n > 1") \
        .select("filter", F.ceil(F.col("n") / BLOCK_VECTORS).cast("int").alias("blocks"))
    paired = entries.join(blocks, "filter").withColumn("block", F.pmod(F.xxhash64(F.lit(1), "id"), "blocks").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    counted = stored(paired.groupBy("filter", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).applyInArrow(
        lambda key, table: count_links(key[0].as_py(), table, cosine), "id long, links long, root long")
        .where("links > 0 OR id <> root"), "cap-links")

    parts = components(counted.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    totals = counted.groupBy("id").agg(F.sum("links").alias("links"))
    known = distinct.select("id", "copies", "holder").join(totals, "id", "left").join(parts, "id", "left") \
        .withColumn("component", F.coalesce("component", "id"))
    smallest = known.groupBy("component").agg(F.min("holder").alias("smallest"))
    known = known.join(smallest, "component").select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "smallest")
    return rows.select("key", "id").join(known, "id", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("smallest", "key").alias("component_id"), F.coalesce(F.col("key") == F.coalesce("smallest", "key"), F.lit(True)).alias("kept"))
