"""BPE encoding that reuses content-defined chunks, and decoding.

A rolling hash over the bytes cuts texts where their content says so, hence
passages that documents share give the same chunks wherever they stand.  Each
task encodes a chunk once and looks it up afterwards.  Chunks rarely end where
tokens do.  A join is therefore repaired by encoding the stretch around it
anew, out to the nearest places on both sides where every encoding breaks: a
white-space byte after a visible ASCII one always starts a new piece of text.
There the chunk's ids and those of the whole text agree, so the ids are exactly
those of encoding the whole text at once.

Documents never move between executors: moving ids costs more than making them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from shopstream.llm import tokenizer
from shopstream.llm.words import text_slices

_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)
#: Bytes that the rolling hash sees.
WINDOW = 32


def chunk_cuts(data: np.ndarray, offsets: np.ndarray, chunk_bytes: int) -> np.ndarray:
    """Where the rolling hash cuts, on average every ``chunk_bytes``; never
    inside a character or within the first bytes of a text, where the hash
    would still see its predecessor."""
    rolled = _GEAR[data]
    width = 1
    while width < WINDOW:
        shifted = rolled.copy()
        shifted[width:] += rolled[:-width] << np.uint32(width)
        rolled, width = shifted, 2 * width
    cuts = np.flatnonzero(rolled < np.uint32(2**32 // chunk_bytes)) + 1
    cuts = cuts[cuts < len(data)]
    cuts = cuts[(data[cuts] & 0xC0) != 0x80]
    return cuts[cuts - offsets[np.searchsorted(offsets, cuts, "right") - 1] >= WINDOW]


def segments(data: np.ndarray, offsets: np.ndarray, chunk_bytes: int) -> np.ndarray:
    """Borders between stretches that can be encoded alone: the insides of
    chunks and the joins between them."""
    breaks = np.flatnonzero(((data[1:] == 32) | (data[1:] == 10)) & (data[:-1] > 32) & (data[:-1] < 127)) + 1
    breaks = np.union1d(breaks, offsets)
    cuts = chunk_cuts(data, offsets, chunk_bytes)
    after = np.searchsorted(breaks, cuts, "left")
    before = np.searchsorted(breaks, cuts, "right") - 1
    return np.unique(np.concatenate([breaks[before], breaks[after], offsets]))


def encode_slices(batches: Iterator[pa.RecordBatch], path: str, column: str, chunk_bytes: int = 2048,
                  cache_bytes: int = 48 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows of the batches with their ids as little-endian unsigned 32-bit integers."""
    encode = tokenizer.load(path).encode_to_numpy
    known: dict[bytes, bytes] = {}
    held = 0
    for batch in batches:
        for row, end, data, offsets in text_slices(batch, column):
            borders = segments(data, offsets, chunk_bytes).tolist() if len(data) else [0]
            raw, parts = data.tobytes(), []
            for a, b in zip(borders, borders[1:]):
                piece = raw[a:b]
                ids = known.get(piece)
                if ids is None:
                    ids = encode(piece.decode(), allowed_special="all").astype("<u4").tobytes()
                    if held > cache_bytes:
                        known.clear()
                        held = 0
                    known[piece] = ids
                    held += len(piece) + len(ids) + 150
                parts.append(ids)
            spans = np.searchsorted(borders, offsets).tolist()
            yield batch.slice(row, end - row), [b"".join(parts[a:b]) for a, b in zip(spans, spans[1:])]


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the ids of each whole text in column ``ids``, as little-endian
    unsigned 32-bit integers in one binary value.

    A null or empty text has no ids.  Repeated rows stay, each with its ids; an
    ``ids`` column of the input is replaced; an empty table stays empty.
    """
    docs = docs.drop(ids)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, encoded in encode_slices(batches, tokenizer_file, text):
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(encoded, pa.binary())], names=[*names, ids])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(ids, BinaryType())]))


def decode(encoded: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded_text") -> DataFrame:
    """Replace the binary column ``ids`` by the text that its ids stand for.

    Bytes that aren't UTF-8 become replacement characters; null ids give an
    empty text; a ``text`` column of the input is replaced.
    """
    encoded = encoded.drop(text)
    keep = [field for field in encoded.schema.fields if field.name != ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_bytes = tokenizer.load(tokenizer_file).decode_bytes
        for batch in batches:
            for row, end, data, offsets in text_slices(batch, ids, 16 << 20):
                numbers, at = data.view("<u4"), (offsets // 4).tolist()
                texts = [decode_bytes(numbers[a:b].tolist()).decode("utf-8", "replace") for a, b in zip(at, at[1:])]
                rows = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays([*(rows.column(f.name) for f in keep), pa.array(texts, pa.string())],
                                                 names=[*(f.name for f in keep), text])

    return encoded.mapInArrow(run, StructType([*keep, StructField(text, StringType())]))
