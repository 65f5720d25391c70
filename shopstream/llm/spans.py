"""Spans of regular-expression matches, as DataFrame expressions.

Spans count in characters (code points), ends are exclusive, and matches are the
leftmost, non-overlapping ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,value:string>>"


def find(text: Column, pattern: Column | str, holds: Column | None = None) -> Column:
    """All matches of ``pattern`` in ``text`` as structs of start, end and value.

    ``holds`` is a cheap test that any text with a match passes; others are not
    searched.  The texts between matches give the positions.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["between"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.filter(F.arrays_zip(between.alias("between"), values.alias("value")), lambda pair: pair["value"].isNotNull())
    found = F.aggregate(pairs, start, add, lambda state: state["spans"])
    possible = F.regexp_like(text, pattern)
    return F.when(possible if holds is None else holds & possible, found).otherwise(F.array().cast(SPAN))


def label(spans: dict[str, Column]) -> Column:
    """One array of structs (start, rank, end, kind, value), ordered by start and
    then by the order of the kinds given."""
    def labelled(rank: int, kind: str, column: Column) -> Column:
        return F.transform(column, lambda span: F.struct(
            span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"),
            F.lit(kind).alias("kind"), span["value"].alias("value")))

    return F.array_sort(F.concat(*(labelled(rank, *named) for rank, named in enumerate(spans.items()))))


def listed(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def count(spans: Column | str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def replace(text: Column, spans: Column, put: Column) -> Column:
    """``text`` with every span replaced; ``put`` maps a kind to its replacement.
    Of overlapping spans the first is replaced, and the rest of the others with it."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, span: Column) -> Column:
        inside = span["start"] < state["at"]
        kept = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(inside, state["parts"]).otherwise(F.concat(state["parts"], F.array(kept, put[span["kind"]]))).alias("parts"))

    done = F.aggregate(spans, start, add, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
