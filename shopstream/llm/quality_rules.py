"""Quality of texts by rules that vote, weighed by how far they can be trusted.

Each rule calls a text good or bad, or abstains.  No labels are needed: from how the
rules agree, expectation-maximisation estimates how often each calls bad texts and
good texts bad, and from that the probability that a text is good.  One failed rule
of little weight doesn't drop a text, and several weak ones together can.

``measure`` computes counts and votes on the JVM, one text at a time; ``judge`` needs
only those, and estimates from the number of texts with each combination of votes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.stored import stored

SPACE = " \t\n\x0b\x0c\r"
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Rule: (measure, bad if beyond, good if within); a measure between the bounds abstains.
#: Shares are of words, lines, letters or characters other than white space.
RULES = {
    "repeated words": ("repeated", 0.2, 0.05),
    "repeated lines": ("repeated_lines", 0.3, 0.1),
    "stuttering": ("stuttered", 0.2, 0.05),
    "symbols": ("symbols", 0.1, 0.02),
    "capitals": ("capitals", 0.5, 0.2),
    "few letters": ("other_characters", 0.15, 0.08),
    "words without letters": ("letterless", 0.2, 0.05),
    "unfinished lines": ("unfinished_lines", 0.9, 0.4),
}

#: No rule is taken to call fewer good texts bad than this, or one failed rule could decide.
LEAST_ERROR = 0.02
ROUNDS, PRECISION = 100, 1e-4


def _repeated_words(hashes: Column) -> Column:
    """Words in windows of ``WINDOW`` that occur more than once, from the windows' hashes in order."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def covered(windows: Column) -> Column:
        again = lambda w, i: (w["hash"] == F.get(windows, i - 1)["hash"]) | (w["hash"] == F.get(windows, i + 1)["hash"])
        places = F.sort_array(F.transform(F.filter(windows, lambda w, i: F.coalesce(again(w, i), F.lit(False))), lambda w: w["at"]))
        return F.aggregate(places, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")), lambda done, at: F.struct(
            at.alias("last"), (done["words"] + F.least(F.lit(WINDOW), at - done["last"])).alias("words")), lambda done: done["words"])

    # a lambda's variable holds the sorted windows, which would else be sorted again at each use
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(F.transform(F.array(placed), covered)[0])


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of words, their characters, symbols, repeated lines and repeated words, and ``votes``.

    A word is a run without white space.  ``votes`` has one element for each of ``RULES``: true for good,
    false for bad, null to abstain.  A null or blank text has counts of 0, and all rules abstain.
    Windows of words are compared by 64-bit hashes.  Columns of these names are replaced.
    """
    docs = docs.drop(*COUNTS, "votes")
    own = [f"`{c}`" for c in docs.columns]
    body = F.coalesce(F.col(text), F.lit(""))
    blank = F.btrim(body, F.lit(SPACE)) == ""
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    parts = docs.select(F.struct(*own).alias("row"), F.struct(
        F.when(blank, F.array().cast("array<string>")).otherwise(F.split(F.btrim(body, F.lit(SPACE)), r"[\x20\x09-\x0D]+")).alias("words"),
        lines.alias("lines"), F.regexp_count(body, F.lit(r"[#*$%&|<>]")).alias("symbols"),
        F.length(F.regexp_replace(body, r"\P{L}+", "")).alias("letters"), F.length(F.regexp_replace(body, r"\P{Lu}+", "")).alias("capitals")).alias("of"))
    parts = parts.withColumn("hashes", F.transform("of.words", lambda word: F.xxhash64(word)))
    windows = F.when(F.size("hashes") >= WINDOW, F.transform(F.slice("hashes", F.lit(1), F.size("hashes") - WINDOW + 1), lambda _, i: F.xxhash64(
        *(F.get("hashes", i + n) for n in range(WINDOW))))).otherwise(F.array().cast("array<long>"))
    parts = parts.withColumn("windows", windows)
    counted = parts.select(
        "row", F.struct(F.size("of.words").alias("n_words"), F.length(F.array_join("of.words", "")).alias("word_chars"), F.col("of.symbols").alias("n_symbols"),
                        (F.size("of.lines") - F.size(F.array_distinct("of.lines"))).alias("n_dup_lines"),
                        _repeated_words(F.col("windows")).alias("n_repeat_words")).alias("n"),
        F.size("of.lines").alias("lines"), F.col("of.letters").alias("letters"), F.col("of.capitals").alias("capitals"),
        F.size(F.filter("hashes", lambda h, i: F.coalesce(h == F.get("hashes", i + 1), F.lit(False)))).alias("stuttered"),
        F.size(F.filter("of.words", lambda word: ~F.rlike(word, F.lit(r"\p{L}")))).alias("letterless"),
        F.size(F.filter("of.lines", lambda line: ~F.rlike(line, F.lit(r"[.!?。！？][\s\"')\]]*$")))).alias("unfinished"))
    share = {
        "repeated": F.col("n.n_repeat_words") / F.col("n.n_words"), "repeated_lines": F.col("n.n_dup_lines") / F.col("lines"),
        "stuttered": F.col("stuttered") / F.col("n.n_words"), "symbols": F.col("n.n_symbols") / F.col("n.n_words"),
        "capitals": F.try_divide("capitals", "letters"), "other_characters": 1 - F.col("letters") / F.col("n.word_chars"),
        "letterless": F.col("letterless") / F.col("n.n_words"), "unfinished_lines": F.col("unfinished") / F.col("lines")}
    votes = [F.when(share[name] > bad, False).when(share[name] <= good, True) for name, bad, good in RULES.values()]
    return counted.select("row.*", *(F.col(f"n.{c}").cast("long").alias(c) for c in COUNTS),
                          F.when(F.col("n.n_words") > 0, F.array(*votes)).otherwise(F.array_repeat(F.lit(None).cast("boolean"), len(RULES))).alias("votes"))


def _quality(good: float, called_bad: list[tuple[float, float]]) -> Column:
    """Probability that a text is good, given its ``votes``, the share of good texts and how often
    each rule calls (good, bad) texts bad."""
    odds = F.lit(math.log(good / (1 - good)))
    for i, (of_good, of_bad) in enumerate(called_bad):
        vote = F.get("votes", F.lit(i))
        odds = odds + F.when(vote.isNull(), 0.0).when(vote, math.log((1 - of_good) / (1 - of_bad))).otherwise(math.log(of_good / of_bad))
    return 1 / (1 + F.exp(-odds))


def estimate(measured: DataFrame) -> tuple[float, list[tuple[float, float]]]:
    """The share of good texts, and how often each rule calls (good, bad) texts bad.

    There are at most 3 to the power of the number of rules combinations of votes,
    whatever the number of texts, and each round aggregates only those.  A few
    added counts keep every rate off 0 and 1.
    """
    combinations = stored(measured.groupBy("votes").agg(F.count("*").alias("texts")).coalesce(1), "vote-combinations")
    good, called_bad = 0.8, [(0.05, 0.5)] * len(RULES)
    for _ in range(ROUNDS):
        weighed = combinations.select("votes", "texts", (F.col("texts") * _quality(good, called_bad)).alias("good")).withColumn("bad", F.col("texts") - F.col("good"))
        sums = [F.sum("texts"), F.sum("good")]
        for i in range(len(RULES)):
            vote = F.get("votes", F.lit(i))
            sums += [F.sum(F.when(condition, F.col(kind))) for kind in ("good", "bad") for condition in (~vote, vote.isNotNull())]
        texts, of_good, *votes = [value or 0 for value in weighed.agg(*sums).first()]
        before = [good, *(rate for rates in called_bad for rate in rates)]
        good = (of_good + 8) / (texts + 10)
        called_bad = [(max((a + 0.5) / (b + 10), LEAST_ERROR), (c + 5) / (d + 10)) for a, b, c, d in zip(*[iter(votes)] * 4)]
        if max(abs(a - b) for a, b in zip(before, [good, *(rate for rates in called_bad for rate in rates)])) < PRECISION:
            break
    return good, called_bad


def judge(measured: DataFrame) -> DataFrame:
    """Add ``quality``, the probability that a text is good, to the rows of ``measure``.

    Where all rules abstain it is the share of good texts.  An empty table stays empty.
    """
    return measured.withColumn("quality", _quality(*estimate(measured)))
