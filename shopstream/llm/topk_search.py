"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are documents whose terms are the dimensions.  Each task holds a range of
them as a forward index, cut into blocks of similar vectors with the largest and
smallest value of every dimension.  Those bound the score that any member can reach
with a query.  A query visits blocks from the highest bound down and stops when the
next bound is below its k-th best score, so no better vector is ever missed.

A range of vectors meets a batch of queries as one pair of rows; tasks return the
best k of each query, from which a window takes the overall best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.stored import stored

#: Vectors in a range, in a block of it, and queries in a batch.
RANGE, BLOCK, QUERIES = 8192, 256, 1024
#: Groups of ranges that are searched apart; each gets a copy of all queries.
SLOTS = 64


def cut_blocks(values: np.ndarray) -> np.ndarray:
    """An order of the vectors in which similar ones are near each other."""
    pivots = values[np.linspace(0, len(values) - 1, max(1, len(values) // BLOCK)).astype(int)].astype(float)
    pivots -= values.mean(0)
    return np.argsort((values @ pivots.T - (pivots * pivots).sum(1) / 2).argmax(1), kind="stable")


def search_range(queries: np.ndarray, query_rows: np.ndarray, values: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """(scores, positions) of each query's best k vectors of the range; missing ones have position -1."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(values).max(initial=0)) * values.shape[1]
    exact = np.float64 if largest < 2**53 else np.int64  # floating-point products are fast, and exact up to there
    queries, values = queries.astype(exact), values.astype(exact)
    order = cut_blocks(values)
    blocks = [order[i:i + BLOCK] for i in range(0, len(order), BLOCK)]
    high, low = (np.array([f(values[b], axis=0) for b in blocks]) for f in (np.max, np.min))
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    worst = np.iinfo(np.int64).min
    scores, found = np.full((len(queries), k), worst), np.full((len(queries), k), -1)
    tie = np.append(ids, np.iinfo(np.int64).max)
    every = np.arange(len(queries))
    for visit in visits.T:
        active = bounds[every, visit] >= scores[:, -1]
        if not active.any():
            break
        for number in np.unique(visit[active]).tolist():
            asking, members = np.flatnonzero(active & (visit == number)), blocks[number]
            got = (queries[asking] @ values[members].T).astype(np.int64)
            own = query_rows[asking][:, None] == rows[members]
            got = np.concatenate([scores[asking], np.where(own, worst, got)], axis=1)
            places = np.concatenate([found[asking], np.where(own, -1, members)], axis=1)
            best = np.lexsort((tie[places], -got.astype(np.float64) if exact is np.float64 else ~got), axis=1)[:, :k]
            scores[asking] = np.take_along_axis(got, best, 1)
            found[asking] = np.take_along_axis(places, best, 1)
    return scores, found


def _packed(vectors: DataFrame, size: int, prefix: str) -> DataFrame:
    """Rows of up to ``size`` vectors of the same length each."""
    names = [f"{prefix}_{c}" for c in ("dims", "rows", "ids", "values")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("values").value_lengths().to_numpy()
            for dims in np.unique(lengths).tolist():
                same = batch.filter(pa.array(lengths == dims))
                for begin in range(0, same.num_rows, size):
                    part = same.slice(begin, size)
                    blobs = [part.column("row").to_numpy(), part.column("id").to_numpy(), part.column("values").flatten().to_numpy()]
                    yield pa.RecordBatch.from_arrays([pa.array([dims], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in blobs)], names=names)

    return vectors.mapInArrow(run, ", ".join(f"{n} {'int' if n.endswith('dims') else 'binary'}" for n in names))


def search(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "values") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row where ``is_query``.

    ``vector`` holds integers.  Returns ``query_id``, ``rank`` from 1, ``key`` and
    ``score``; ties go to the smaller key.  A row is no result of its own query, but
    a repeated row is.  Rows with a null key, vector or component, or without any, take no part; only
    vectors of the same length are compared; fewer than ``k`` candidates give fewer
    rows; other columns are ignored; an empty table gives an empty result.
    """
    rows = stored(vectors.where(F.col(key).isNotNull() & F.forall(vector, lambda x: x.isNotNull()) & (F.size(vector) > 0)).select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<long>").alias("values"), F.coalesce(is_query, F.lit(False)).alias("asks")), "topk-vectors")
    queries, ranges = _packed(rows.where("asks"), QUERIES, "q"), _packed(rows, RANGE, "d")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                read = lambda name: np.frombuffer(pair[name], np.int64)
                ids = read("d_ids")
                scores, found = search_range(read("q_values").reshape(-1, pair["q_dims"]), read("q_rows"),
                                             read("d_values").reshape(-1, pair["d_dims"]), read("d_rows"), ids, k)
                asked, place = np.nonzero(found >= 0)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    read("q_rows")[asked], read("q_ids")[asked], ids[found[asked, place]], scores[asked, place])],
                    names=["q_row", "query_id", "id", "score"])

    # every batch of queries meets every range: rows / 8192 times queries / 1024 pairs.
    # Ranges are dealt out to slots and the few queries copied to each, so that no task gets all pairs
    ranges = ranges.withColumn("slot", F.pmod(F.xxhash64("d_rows"), F.lit(SLOTS)).cast("int"))
    queries = queries.withColumn("in_slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))))
    pairs = ranges.join(queries, (F.col("q_dims") == F.col("d_dims")) & (F.col("slot") == F.col("in_slot")))
    best = Window.partitionBy("q_row", "query_id").orderBy(F.desc("score"), "id")
    return pairs.mapInArrow(run, "q_row long, query_id long, id long, score long").withColumn("rank", F.row_number().over(best)) \
        .where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
