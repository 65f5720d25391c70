"""Passages that repeat across documents, by hashes of runs of words.

Hashing a run at every word would give one row per word.  Only those runs are
hashed here that start at a minimiser: the word whose following five-gram hashes
lowest among the first ``SPREAD`` starts of a passage.  Two copies of a passage
choose the same start, so nothing is lost and about one run in thirteen remains.
Where such a run, the beginning of a suffix, also stands in another text, all
passages of full length around it are hashed and grouped in turn.  Matches that
overlap are joined to spans.

Copies of a whole text count as one text; their span is all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.stored import stored
from shopstream.llm.words import find_words, hash_ranges, hash_words, text_slices

#: Starts among which a minimiser is chosen, and the words that choose it.
SPREAD, CHOOSING = 25, 5


def choose_suffixes(words: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, suffixes): every start of ``least`` words within a text, and the start of the suffix kept for it."""
    last = np.repeat(first[1:], np.diff(first))
    at = np.arange(len(words))
    lowest = np.append(hash_ranges(words, at, np.minimum(at + CHOOSING, last)), np.full(SPREAD, np.iinfo(np.uint64).max))
    place = np.arange(len(lowest))
    reach = 1
    while reach < SPREAD:  # the lowest hash of ``reach`` places from each on, the first of equal ones, and its place
        step = min(reach, SPREAD - reach)
        later = lowest[step:] < lowest[:-step]
        lowest, place = np.where(later, lowest[step:], lowest[:-step]), np.where(later, place[step:], place[:-step])
        reach += step
    starts = np.flatnonzero(at + least <= last)
    return starts, place[starts]


def _together(owner: np.ndarray, value: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """One row for each owner and value, with lists of the columns: a text that
    says the same again and again gives one row for it."""
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    begins = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])])[:len(owner)])
    offsets = pa.array(np.append(begins, len(owner)).astype(np.int32))
    return owner[begins], value[begins], [pa.ListArray.from_arrays(offsets, pa.array(c[order].astype(np.int32))) for c in columns]


def _shared(found: DataFrame, column: str) -> DataFrame:
    """The rows whose value in ``column`` stands in several texts, with the lowest and highest hash of these."""
    ends = found.groupBy(column).agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high")).where("low < high")
    return found.join(ends, column)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 50) -> DataFrame:
    """(``key``, start, end, other): the spans of each document, in characters, whose
    passages of ``least`` or more successive words also stand in another document.

    ``other`` is such a document for some part of the span.  Words are separated by
    white space, of whatever kind and length.  Null and shorter texts have no
    spans; repeated rows are copies of each other; null keys stay null; other
    columns are ignored; an empty table gives an empty result.
    """
    if least < SPREAD + CHOOSING:
        raise ValueError(f"passages need at least {SPREAD + CHOOSING} words")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text IS NOT NULL").withColumn("text_hash", F.xxhash64("text"))
    prefix = least - SPREAD + 1

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("text_hash").to_numpy()
            for row, _, data, offsets in text_slices(batch):
                begins, ends, first = find_words(data, offsets)
                words = hash_words(data, begins, ends)
                kept = np.unique(choose_suffixes(words, first, least)[1])
                owner = np.searchsorted(first, kept, "right") - 1
                owner, suffix, places = _together(owner, hash_ranges(words, kept, kept + prefix).view(np.int64), kept - first[owner])
                yield pa.RecordBatch.from_arrays([pa.array(names[row + owner]), pa.array(suffix), *places], names=["text_hash", "suffix", "positions"])

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("text_hash").to_numpy()
            for row, end, data, offsets in text_slices(batch):
                begins, ends, first = find_words(data, offsets)
                words = hash_words(data, begins, ends)
                starts, chosen = choose_suffixes(words, first, least)
                positions = batch.column("positions").slice(row, end - row)
                alive = np.zeros(len(words), bool)
                alive[positions.flatten().to_numpy() + np.repeat(first[:-1], positions.value_lengths().to_numpy())] = True
                starts = starts[alive[chosen]]
                owner = np.searchsorted(first, starts, "right") - 1
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                before = chars[offsets[owner]]
                owner, passage, places = _together(owner, hash_ranges(words, starts, starts + least).view(np.int64),
                                                   chars[begins[starts]] - before, chars[ends[starts + least - 1]] - before)
                yield pa.RecordBatch.from_arrays([pa.array(names[row + owner]), pa.array(passage), *places],
                                                 names=["text_hash", "passage", "starts", "ends"])

    holders = stored(rows.groupBy("text_hash").agg(F.count("*").alias("copies"), F.min("key").alias("holder"), F.max("key").alias("last"),
                                                   F.max(F.regexp_count("text", F.lit(r"[^\t-\r ]+"))).alias("words"), F.max(F.length("text")).alias("chars")),
                     "passage-texts")
    # one row speaks for all copies of a text
    speaks = holders.select(F.col("text_hash").alias("hash"), "holder")
    found = stored(rows.join(speaks, (rows["text_hash"] == speaks["hash"]) & rows["key"].eqNullSafe(speaks["holder"])).select("text_hash", "text")
                   .mapInArrow(suffixes, "text_hash long, suffix long, positions array<int>"), "passage-suffixes")
    # a set, as rows that repeat both key and text give the same positions again
    alive = _shared(found, "suffix").groupBy("text_hash").agg(F.flatten(F.collect_set("positions")).alias("positions")) \
        .join(holders.select("text_hash", "holder"), "text_hash")
    texts = rows.join(alive, (rows["text_hash"] == alive["text_hash"]) & rows["key"].eqNullSafe(alive["holder"])) \
        .select(alive["text_hash"], "text", "positions")
    full = stored(texts.mapInArrow(passages, "text_hash long, passage long, starts array<int>, ends array<int>"), "passage-matches")
    matched = _shared(full, "passage").join(holders.where("copies = 1").select("text_hash"), "text_hash", "left_semi") \
        .select("text_hash", F.explode(F.arrays_zip("starts", "ends")).alias("at"), "low", "high") \
        .select("text_hash", F.col("at.starts").alias("start"), F.col("at.ends").alias("end"), F.when(F.col("low") == F.col("text_hash"), F.col("high")).otherwise(F.col("low")).alias("other"))

    so_far = Window.partitionBy("text_hash").orderBy("start", "end")
    begins = F.coalesce(F.col("start") > F.max("end").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    spans = matched.withColumn("begins", begins.cast("int")).withColumn("span", F.sum("begins").over(so_far.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("text_hash", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("other").alias("other_hash"))
    others = holders.select(F.col("text_hash").alias("other_hash"), F.col("holder").alias("other"))
    single = spans.join(others, "other_hash") \
        .select("text_hash", "start", "end", "other")
    keys = rows.select("key", "text_hash")
    copied = keys.join(holders.where((F.col("copies") > 1) & (F.col("words") >= least)), "text_hash").select(
        "key", F.lit(0).alias("start"), F.col("chars").alias("end"), F.when(F.col("key") == F.col("holder"), F.col("last")).otherwise(F.col("holder")).alias("other"))
    return keys.join(single, "text_hash").select("key", "start", "end", "other").union(copied).withColumnRenamed("key", key)
