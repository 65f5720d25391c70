"""Language identification of whole texts and of spans in mixed-language texts.

A model holds, for hashed four-byte sequences, how likely each language is given
the sequence, and which scripts each language is written in.  A word scores each
language by the sum over its letters; languages that don't use the word's script
drop out.  Viterbi decoding with a penalty for switching then labels the words.

Most texts are in one language throughout.  That label is known to be the best
path without decoding if no stretch of words gains more than half a penalty in any
other language: two such stretches side by side share one switch between them, which
costs as much as both gain.  Only the remaining texts are decoded word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstream.llm.words import find_words, text_slices

BUCKETS = 1 << 16
UNKNOWN = "und"

#: Scripts by the first byte of a character in UTF-8: Latin, Greek, Cyrillic and Armenian, Hebrew,
#: Arabic, Indic and Thai, Georgian and Ethiopic, kana, Han, Hangul.  Script 0 stands for no letter.
SCRIPT_LEADS = [(0xC3, 0xCA), (0xCD, 0xCF), (0xD0, 0xD5), (0xD6, 0xD7), (0xD8, 0xDD), (0xE0, 0xE0), (0xE1, 0xE1),
                (0xE3, 0xE3), (0xE4, 0xE9), (0xEA, 0xED)]
SCRIPT = np.zeros(256, np.int8)
for _number, (_first, _last) in enumerate(SCRIPT_LEADS, 1):
    SCRIPT[_first:_last + 1] = _number
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LETTER = np.zeros(256, bool)
LETTER[97:123] = LETTER[0x80:] = True
SCRIPT[97:123] = 1


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray  # (BUCKETS + 1, languages): log-likelihoods; the last row is for what isn't a letter
    scripts: np.ndarray  # (scripts, languages): 0, or a penalty where the language doesn't use the script


def _sequences(data: np.ndarray) -> np.ndarray:
    """A bucket for each letter from it, its predecessor and the next two bytes."""
    low = LOWER[data]
    around = np.full(len(low) + 3, 32, np.uint32)
    around[1:-2] = low
    mixed = around[:-3] * np.uint32(0x85EBCA6B) + around[1:-2] * np.uint32(0xC2B2AE35) \
        + around[2:-1] * np.uint32(0x27D4EB2F) + around[3:] * np.uint32(0x165667B1)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x9E3779B1)
    return np.where(LETTER[low], mixed >> np.uint32(16), np.uint32(BUCKETS))


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", docs_per_language: int = 3000) -> Model:
    """Fit a model to labelled rows.

    At most about ``docs_per_language`` texts of each language are read, chosen by
    a hash of the text; rows with a null text or label are ignored.  No usable row
    gives a model without languages.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((BUCKETS + 1, 0), np.float32), np.zeros((len(SCRIPT_LEADS) + 1, 0), np.float32))
    share = F.create_map(*(F.lit(x) for name in languages for x in (name, docs_per_language / sizes[name])))[F.col("lang")]
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).repartition(8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(languages), BUCKETS + 1 + len(SCRIPT_LEADS) + 1), np.uint32)
        for batch in batches:
            labels = [languages.index(x) for x in batch.column("lang").to_pylist()]
            for row, end, data, offsets in text_slices(batch):
                buckets, scripts = _sequences(data), SCRIPT[LOWER[data]].astype(np.int64) + BUCKETS + 1
                for i in range(row, end):
                    part = slice(offsets[i - row], offsets[i - row + 1])
                    for seen in (buckets[part], scripts[part]):
                        found[labels[i]] += np.bincount(seen, minlength=found.shape[1]).astype(np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], names=["counts"])

    parts = [np.frombuffer(r["counts"], np.uint32) for r in chosen.mapInArrow(count, "counts binary").collect()]
    counts = np.sum(parts, axis=0, dtype=float).reshape(len(languages), -1).T
    grams, scripts = counts[:BUCKETS], counts[BUCKETS + 2:]
    rates = grams / np.maximum(grams.sum(0), 1) + 1e-6
    scores = np.zeros((BUCKETS + 1, len(languages)), np.float32)
    scores[:BUCKETS] = np.log(rates / rates.sum(1, keepdims=True))
    used = np.vstack([np.ones(len(languages), bool), scripts / np.maximum(scripts.sum(0), 1) >= 0.001])
    return Model(languages, scores, np.where(used, 0, -50).astype(np.float32))


def word_scores(model: Model, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Log-likelihood of each word in each language."""
    if not len(starts):
        return np.zeros((0, len(model.languages)))
    letters = model.scores[_sequences(data)]
    foreign = np.flatnonzero(SCRIPT[data] > 1)
    penalties = model.scripts[SCRIPT[data[foreign]]]
    letters[foreign] = np.where(penalties.max(1, keepdims=True, initial=-50) < 0, 0, letters[foreign] + penalties)
    return np.add.reduceat(letters, starts, axis=0, dtype=np.float64)


def decode(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word of one text."""
    best, back = scores[0], np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1])
    for t in range(1, len(scores)):
        top = int(best.argmax())
        switched = best[top] - penalty
        back[t] = np.where(best >= switched, own, top)
        best = np.maximum(best, switched) + scores[t]
    path = np.empty(len(scores), np.int64)
    path[-1] = best.argmax()
    for t in range(len(scores) - 1, 0, -1):
        path[t - 1] = back[t, path[t]]
    return path


def label_words(scores: np.ndarray, first: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Language of each word, and the summed scores of each text."""
    texts = np.repeat(np.arange(len(first) - 1), np.diff(first))
    sums = np.vstack([np.zeros(scores.shape[1]), np.cumsum(scores, axis=0)])
    totals = sums[first[1:]] - sums[first[:-1]]
    main = totals.argmax(1)
    labels = main[texts]
    gains = scores - scores[np.arange(len(scores)), labels][:, None]
    drop = 1e7 * texts[:, None]  # makes the running minimum start anew with each text
    after = np.cumsum(gains, axis=0)
    gained = ((after - drop) - np.minimum.accumulate(after - gains - drop, axis=0)).max(1, initial=0)
    for i in np.unique(texts[gained > penalty / 2]).tolist():
        labels[first[i]:first[i + 1]] = decode(scores[first[i]:first[i + 1]], penalty)
    return labels, totals


def identify(docs: DataFrame, model: Model, text: str = "text", penalty: float = 20.0) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_spans`` to ``docs``.

    ``lang_pred`` is the language of most letters, ``und`` for a null text, one
    without a letter, or a model without languages; ``lang_score`` is the share of
    the letters in it times its probability for the whole text, 0 for ``und``.
    ``lang_spans`` lists (start, end, lang) in characters.  Repeated rows are
    treated alike, columns of these names are replaced, an empty table stays empty.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_spans", "has_letter")
    names = docs.columns
    count = len(model.languages)
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable = batch.column("has_letter").to_pylist()
            for row, end, data, offsets in text_slices(batch, text, 1 << 19):
                starts, ends, first = find_words(data, offsets)
                labels, totals = label_words(word_scores(model, data, starts), first, penalty) if count and len(starts) else ([], [])
                letters = np.concatenate([[0], np.cumsum(LETTER[LOWER[data]])])
                weight = letters[ends] - letters[starts]
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                predicted, scores, found = [], [], []
                for i in range(end - row):
                    a, b = first[i], first[i + 1]
                    if not (usable[row + i] and count and b > a):
                        predicted.append(UNKNOWN), scores.append(0.0), found.append([])
                        continue
                    own = labels[a:b]
                    shares = np.bincount(own, weight[a:b], minlength=count)
                    top = int(shares.argmax())
                    odds = np.exp(np.minimum(totals[i] - totals[i][top], 50)).sum()
                    predicted.append(model.languages[top])
                    scores.append(float(shares[top] / max(shares.sum(), 1) / odds))
                    turns = np.concatenate([[0], np.flatnonzero(np.diff(own)) + 1, [b - a]])
                    found.append([{"start": int(chars[starts[a + s]] - chars[offsets[i]]), "end": int(chars[ends[a + e - 1]] - chars[offsets[i]]),
                                   "lang": model.languages[own[s]]} for s, e in zip(turns, turns[1:])])
                rows = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in names), pa.array(predicted, pa.string()),
                                                  pa.array(scores, pa.float64()), pa.array(found, spans)],
                                                 names=[*names, "lang_pred", "lang_score", "lang_spans"])

    schema = StructType([*docs.schema.fields, *StructType.fromDDL(
        "lang_pred string, lang_score double, lang_spans array<struct<start:int,end:int,lang:string>>").fields])
    return docs.withColumn("has_letter", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))).mapInArrow(run, schema)


def held_out(key: Column) -> Column:
    """The quarter of documents that no model may learn from: crc32(key) mod 4 = 2."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))
