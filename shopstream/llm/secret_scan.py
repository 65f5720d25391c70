"""Scan for credentials: known shapes, and strings that look random.

Three kinds have a known shape: values assigned to names such as ``password``,
cloud access keys, and long hexadecimal strings.  Beyond those, every long run of
key characters takes a battery of randomness tests.  Its encoding is inferred
from its characters (hexadecimal, base 32, or base 64); then a chi-squared test
of uniform use of that alphabet, a runs test about its middle and a lag-one
serial correlation test are combined by Fisher's method into one p-value, high
for random strings and near 0 for words and names.

Short strings often pass by luck.  Runs of letters in one case are words, not
keys, so they tell how often that happens at each length: a score only counts
where words reach it so rarely that at most ``false_share`` of the strings
reported at that length would be words.

Everything runs as DataFrame expressions in one pass over the texts; only counts
per length and score (a few hundred rows) reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm import spans
from shopstream.llm.stored import stored

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGNED_NAME = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
RUN = r"[A-Za-z0-9+/_=-]{20,}"
SCORE_BINS = 20

ALPHABETS = {"hex": "0123456789abcdef", "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
             "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"}


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` >= 0, within 2%."""
    return F.exp(-0.717 * z - 0.416 * z * z) / 2


def randomness(value: Column) -> Column:
    """Combined p-value of the test battery: 0 for regular, up to 1 for random strings."""
    value = F.rtrim(F.translate(value, "-_", "+/"), F.lit("="))
    encoding = F.when(value.rlike("^[0-9a-f]+$") | value.rlike("^[0-9A-F]+$"), "hex") \
        .when(value.rlike("^[A-Z2-7]+$"), "base32").otherwise("base64")
    plain = F.when(encoding == "hex", F.lower(value)).otherwise(value)

    def battery(given: Column) -> Column:
        text, letters = given["text"], given["letters"]
        size, n = F.length(letters).cast("double"), F.length(text).cast("double")
        squares = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda total, c: total + F.pow(
            n - F.length(F.replace(text, c)), F.lit(2)))
        uniform = (squares * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1))
        codes = F.transform(F.filter(F.split(text, ""), lambda c: c != ""),
                            lambda c: F.position(c, letters) - (size + 1) / 2)
        pairs = F.zip_with(codes, F.slice(codes, F.lit(2), F.size(codes)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        pairs = F.filter(pairs, lambda p: p["b"].isNotNull())
        changes = F.size(F.filter(pairs, lambda p: (p["a"] > 0) != (p["b"] > 0)))
        runs = F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        spread = F.greatest(F.aggregate(codes, F.lit(0.0), lambda total, a: total + a * a), F.lit(1e-9))
        serial = F.abs(F.aggregate(pairs, F.lit(0.0), lambda total, p: total + p["a"] * p["b"])) / spread * F.sqrt(n)
        chances = [F.when(uniform > 0, _tail(uniform)).otherwise(1 - _tail(-uniform)), 2 * _tail(runs), 2 * _tail(serial)]
        half = -sum((F.log(F.greatest(F.least(p, F.lit(1.0)), F.lit(1e-300))) for p in chances), F.lit(0.0))
        return F.exp(-half) * (1 + half + half * half / 2)  # chi-squared tail, 6 degrees of freedom

    letters = F.create_map(*(F.lit(x) for pair in ALPHABETS.items() for x in pair))[encoding]
    given = F.array(F.struct(plain.alias("text"), letters.alias("letters")))
    return F.when(F.length(plain) > 1, F.transform(given, battery)[0]).otherwise(0.0)


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", false_share: float = 0.05) -> DataFrame:
    """Secrets of every text: ``key`` and ``secrets``, an array of structs
    (start, rank, end, kind, value) ordered by start.

    Kinds are ``assign``, ``access``, ``hex`` and ``random``.  A null text counts as
    empty and has none; repeated rows and null keys each give a row; other columns
    are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    shaped = rows.select("key", spans.find(F.col("text"), ASSIGNED).alias("assign"),
                         spans.find(F.col("text"), ACCESS_KEY, F.contains("text", F.lit("AKIA"))).alias("access"),
                         spans.find(F.col("text"), HEX).alias("hex"), spans.find(F.col("text"), RUN).alias("runs"))
    shaped = shaped.withColumn("assign", F.filter("assign", lambda s: F.length(F.regexp_replace(s["value"], ASSIGNED_NAME, "")) >= 6))
    scored = stored(shaped.withColumn("runs", F.transform("runs", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        F.floor(F.log2(F.length(s["value"])) * 2).cast("int").alias("size"),
        F.floor(randomness(s["value"]) * SCORE_BINS).cast("int").alias("score"),
        s["value"].rlike("^([A-Z]?[a-z]+|[A-Z]+)$").alias("word")))), "secret-scan")

    counts = scored.select(F.explode("runs").alias("run")).groupBy("run.size", "run.score").agg(
        F.count_if("run.word").alias("words"), F.count_if(~F.col("run.word")).alias("others"))
    above = Window.partitionBy("size").orderBy(F.desc("score"))
    least = counts.select("size", "score", F.sum("words").over(above).alias("words"), F.sum("others").over(above).alias("others")) \
        .where(F.col("words") <= false_share * F.col("others")).groupBy("size").agg(F.min("score").alias("score")).collect()
    passes = lambda run: reduce(lambda a, b: a | b, ((run["size"] == r["size"]) & (run["score"] >= F.lit(max(1, r["score"])))
                                                     for r in least), F.lit(False))
    random = F.transform(F.filter("runs", lambda run: ~run["word"] & passes(run)), lambda run: F.struct(
        run["start"].alias("start"), run["end"].alias("end"), run["value"].alias("value")))
    return scored.select(F.col("key").alias(key), spans.label(
        {"assign": F.col("assign"), "access": F.col("access"), "hex": F.col("hex"), "random": random}).alias("secrets"))
