"""Packing token sequences with non-negative least squares.

A document of n tokens gives n // window full sequences and one remainder.
Remainders are packed whole where possible: pairs and triples of lengths that
fill a window exactly are enumerated, their repeat counts are fitted to the
histogram of remainders by non-negative least squares and rounded, and what is
left over is laid end to end and cut at window borders.

Only the histogram (one number per length) reaches the driver.  Each remainder
knows its rank among those of its length from its task's counter and the counts
of earlier tasks; length and rank give its place by arithmetic, so neither a
common length nor a large group of copies gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.bpe import encode_slices
from shopstream.llm.stored import stored

END_OF_TEXT = 0


def fit_counts(histogram: np.ndarray, combinations: list[tuple[int, ...]], sweeps: int = 60) -> np.ndarray:
    """Non-negative repeat counts x that minimise |A x - histogram|^2, where
    column j of A counts the lengths of combination j; by coordinate descent."""
    uses = [[(length, parts.count(length)) for length in sorted(set(parts))] for parts in combinations]
    counts, rest = [0.0] * len(uses), histogram.astype(float).tolist()
    for _ in range(sweeps):
        moved = 0.0
        for j, own in enumerate(uses):
            step = sum(k * rest[length] for length, k in own) / sum(k * k for _, k in own)
            step = max(step, -counts[j])
            if step:
                counts[j] += step
                moved = max(moved, abs(step))
                for length, k in own:
                    rest[length] -= k * step
        if moved < 0.25:
            break
    return np.array(counts)


def plan_windows(histogram: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Where the pieces of each length go.

    ``histogram[n]`` counts pieces of n tokens, n <= window.  Pieces ranked
    ``rank .. `` of ``length`` take one slot each of consecutive sequences from
    ``sequence`` on, at ``offset``; pieces from rank ``loose[length]`` on lie end
    to end from ``position[length]`` on, cut at ``borders`` into the sequences
    that start with ``tail``.
    """
    left = histogram.astype(np.int64).copy()
    slots = [(window, 0, 0, 0)]
    sequence = int(left[window])
    left[window] = 0
    pairs = [(a, window - a) for a in range(1, window // 2 + 1)]
    triples = [(a, a, window - 2 * a) for a in range(1, (window - 1) // 2 + 1)]
    combinations = pairs + triples
    fitted = np.rint(fit_counts(left, combinations)).astype(np.int64)
    for j in np.argsort(-fitted, kind="stable"):
        parts = combinations[j]
        repeats = min(int(fitted[j]), *(int(left[n]) // parts.count(n) for n in parts))
        if repeats <= 0:
            continue
        offset = 0
        for length in parts:
            slots.append((length, int(histogram[length] - left[length]), sequence, offset))
            left[length] -= repeats
            offset += length
        sequence += repeats
    lengths = np.arange(window + 1)
    mass = left * lengths
    position = np.concatenate([[0], np.cumsum(mass[::-1])])[:-1][::-1]  # the longest first
    total = int(mass.sum())
    # the last, partly filled window becomes sequences of a power of two, which need no padding
    rest, at, tail = total % window, total - total % window, [total - total % window]
    for bit in reversed(range(window.bit_length())):
        if rest >> bit & 1:
            at += 1 << bit
            tail.append(at)
    slots.sort()
    return {"slots": np.array(slots, np.int64), "loose": histogram - left, "position": position,
            "tail": np.array(tail, np.int64), "sequence": np.array(sequence)}


def cut_loose(start: int, length: int, plan: dict[str, np.ndarray], window: int) -> list[tuple[int, int, int, int]]:
    """(start in the piece, length, sequence, offset) of the parts of a loose piece."""
    tail, parts, at, end = plan["tail"], [], start, start + length
    while at < end:
        if at < tail[0]:
            border, number = (at // window + 1) * window, at // window
            begin = border - window
        else:
            k = int(np.searchsorted(tail, at, "right"))
            begin, border, number = int(tail[k - 1]), int(tail[k]), int(tail[0]) // window + k - 1
        stop = min(end, border)
        parts.append((at - start, stop - at, int(plan["sequence"]) + number, at - begin))
        at = stop
    return parts


def pack(docs: DataFrame, tokenizer_file: str, window: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents and their places in sequences of ``window`` tokens.

    A document is its ids and one end-of-text id, so a null or empty text is one
    token.  Returns, per piece, the key, ``start`` (ids of the document before
    it), ``length``, ``token_ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Every sequence is full or has
    a power of two tokens.  Repeated and null keys are documents of their own;
    other columns are ignored; an empty table gives no pieces.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = docs.schema["key"].dataType.simpleString()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(window + 1, np.int64)
        stop = np.array([END_OF_TEXT], "<u4").tobytes()
        for rows, encoded in encode_slices(batches, tokenizer_file, "text"):
            at, start, ranks, pieces, sizes = [], [], [], [], []
            for i, ids in enumerate(encoded):
                ids += stop
                for a in range(0, len(ids), 4 * window):
                    piece = ids[a:a + 4 * window]
                    n = len(piece) // 4
                    at.append(i)
                    start.append(a // 4)
                    ranks.append(seen[n])
                    pieces.append(piece)
                    sizes.append(len(ids) // 4)
                    seen[n] += 1
            yield pa.RecordBatch.from_arrays(
                [rows.column("key").take(pa.array(at, pa.int32())), pa.array(start, pa.int64()),
                 pa.array([len(p) // 4 for p in pieces], pa.int32()), pa.array(sizes, pa.int64()),
                 pa.array([task] * len(at), pa.int32()), pa.array(ranks, pa.int64()), pa.array(pieces, pa.binary())],
                names=["key", "start", "length", "doc_tokens", "task", "rank", "token_ids"])

    pieces = stored(docs.mapInArrow(tokenize, f"key {key_type}, start long, length int, doc_tokens long, task int, "
                                              "rank long, token_ids binary"), "pack-pieces")
    counts = pieces.groupBy("length", "task").count()
    histogram = np.zeros(window + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most one row per length
        histogram[row["length"]] = row["n"]
    plan = plan_windows(histogram, window)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked = pieces.join(counts.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")),
                         ["length", "task"])
    ranked = ranked.select("key", "start", "length", "doc_tokens", (F.col("rank") + F.col("before")).alias("rank"), "token_ids")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, sequences, offsets = plan["slots"].T
        order = (lengths << 40) + firsts
        for batch in batches:
            length, rank = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "rank"))
            slot = np.searchsorted(order, (length << 40) + rank, "right") - 1
            at, begin, size = np.arange(len(length)), np.zeros(len(length), np.int64), length.copy()
            sequence, offset = sequences[slot] + rank - firsts[slot], offsets[slot]
            loose = rank >= plan["loose"][length]
            parts = [(i, *part) for i in np.flatnonzero(loose).tolist()
                     for part in cut_loose(int(plan["position"][length[i]] + (rank[i] - plan["loose"][length[i]]) * length[i]),
                                           int(length[i]), plan, window)]
            cut = np.array(parts, np.int64).reshape(-1, 5).T
            at, begin, size, sequence, offset = (np.concatenate([whole[~loose], part]) for whole, part in
                                                 zip((at, begin, size, sequence, offset), cut))
            ids = batch.column("token_ids").to_pylist()
            rows = pa.array(at)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(rows), pa.array(batch.column("start").to_numpy()[at] + begin), pa.array(size),
                 pa.array([ids[i][4 * a:4 * (a + n)] for i, a, n in zip(at.tolist(), begin.tolist(), size.tolist())], pa.binary()),
                 batch.column("doc_tokens").take(rows), pa.array(sequence), pa.array(offset)],
                names=[key, "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])

    return ranked.mapInArrow(place, f"`{key}` {key_type}, start long, length long, token_ids binary, doc_tokens long, "
                                    "sequence_id long, offset long")
