"""Personal data: identifiers by their form, and words that give them away.

Mail addresses, IP addresses, payment card numbers and telephone numbers are
found by their form.  Removing them isn't enough where other words of the same
texts still tell whose they were, so the corpus is asked how much a word reveals: how
many bits of doubt about the identifier are left to whoever reads the word.  That is
taken at the lower confidence bound of how often the identifier comes with the word,
so a single text proves nothing and two texts can.  Words that leave no more doubt
than allowed are removed from every text with that identifier, and numbers among them
become ``<number>``.

Whole texts count, but only as far as they are independent: texts in which the
identifier has the same direct surroundings, or that are near copies by a few
minimum hashes of their runs of five words, share the weight of one.

All steps are DataFrame expressions.  The corpus-wide counts shuffle one row per
word after adding up within each task, never texts.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm import spans
from shopstream.llm.stored import stored

#: A run of local characters is only tried from its start, or from the end of the last match.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
#: Whole chains of single-spaced digits only.
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}(?![ -]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ["email", "ip", "card", "phone"]
NOT_WORD = r"[^\p{L}\p{N}]+"


def luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the check of card numbers."""
    digits = F.split(F.reverse(F.regexp_replace(value, "[^0-9]", "")), "")
    doubled = F.transform(F.filter(digits, lambda d: d != ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def identifiers(text: Column) -> dict[str, Column]:
    """Spans of each kind of identifier."""
    digits = lambda value: F.regexp_count(value, F.lit("[0-9]"))
    return {
        "email": spans.find(text, EMAIL, F.contains(text, F.lit("@"))),
        "ip": F.filter(spans.find(text, IP), lambda s: s["value"].rlike(rf"^{IP_PART}(\.{IP_PART}){{3}}$")),
        "card": F.filter(spans.find(text, CARD), lambda s: luhn(s["value"])),
        "phone": F.filter(spans.find(text, PHONE, F.contains(text, F.lit("+"))), lambda s: digits(s["value"]).between(10, 15)),
    }


def _words(text: Column) -> Column:
    """The different words of ``text`` with three or more characters, in lower case."""
    return F.array_distinct(F.filter(F.split(F.lower(text), NOT_WORD), lambda w: F.length(w) > 2))


def _traits(text: Column) -> Column:
    """Sixteen hashes, of which near copies have some in common and other texts hardly any: of three values each, from
    the lowest hashes of a text's runs of five words in each sixteenth of all hash values."""
    def runs(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - 5, F.lit(0))),
                           lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(5))))

    parts = F.array(*(F.lit((k - 8) << 60) for k in range(16)))
    # lambda variables hold what would be computed again at each use
    hashes = F.transform(F.array(F.split(text, NOT_WORD)), runs)
    lowest = F.transform(hashes, lambda run: F.transform(parts, lambda part: F.array_min(F.transform(run, lambda h: h.bitwiseXOR(part)))))
    return F.transform(lowest, lambda low: F.transform(low, lambda h, i: F.xxhash64(i, h, F.get(low, (i + 1) % 16), F.get(low, (i + 5) % 16))))[0]


def independent_texts(holders: DataFrame) -> DataFrame:
    """(text_hash, identifier, copies, weight): texts alike in any trait have one weight between them."""
    copies = holders.groupBy("text_hash").agg(F.count("*").alias("copies"))
    mentions = holders.select("text_hash", "traits", F.explode("mentions").alias("m")).select(
        "text_hash", F.col("m.identifier").alias("identifier"), F.explode(F.concat(F.array("m.surroundings"), "traits")).alias("trait")).distinct()
    common = mentions.groupBy("identifier", "trait").agg(F.count("*").alias("alike")).where("alike > 1")
    return mentions.join(common, ["identifier", "trait"], "left").groupBy("text_hash", "identifier") \
        .agg((1 / F.coalesce(F.max("alike"), F.lit(1))).alias("weight")).join(copies, "text_hash")


def revealing_words(docs: DataFrame, text: str, doubt: float, confidence: float) -> DataFrame:
    """(text_hash, words): for each text that holds identifiers, the words that reveal one of them."""
    rows = docs.select(F.col(text).alias("text")).where("text IS NOT NULL")
    found = rows.withColumn("found", spans.label(identifiers(F.col("text")))).where(F.size("found") > 0)
    surroundings = lambda s: F.xxhash64(F.substring("text", F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24))),
                                        F.substring("text", s["end"] + 1, F.lit(24)))
    holders = stored(found.select(
        F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words"), _traits(F.col("text")).alias("traits"),
        F.transform("found", lambda s: F.struct(s["value"].alias("identifier"), surroundings(s).alias("surroundings"))).alias("mentions")), "pii-holders")

    z2 = NormalDist().inv_cdf(confidence) ** 2
    texts = stored(independent_texts(holders), "pii-texts")
    # identifiers that have the same texts with the same weights reveal the same words: one stands for all
    known = texts.groupBy("identifier").agg(F.sum("weight").alias("weight"), F.sum("copies").alias("held"),
                                            F.sum(F.xxhash64("text_hash", "weight").cast("decimal(20,0)")).alias("where")) \
        .where(F.col("weight") / (F.col("weight") + z2) >= 2**-doubt) \
        .groupBy("where", "held").agg(F.max(F.struct("weight", "identifier"))["identifier"].alias("identifier"))
    judged = texts.join(known, "identifier").select("text_hash", "identifier", "held", (F.col("weight") / F.col("copies")).alias("part"))
    near = stored(holders.select("text_hash", "words").join(judged, "text_hash").select("identifier", "held", "part", F.explode("words").alias("word"))
                  .groupBy("identifier", "word").agg(F.sum("part").alias("with"), F.count("*").alias("rows"), F.first("held").alias("held")), "pii-near")

    tested = near.groupBy("identifier").agg(F.count("*").alias("tested"))
    likely = near.where(F.col("with") / (F.col("with") + z2) >= 2**-doubt)
    everywhere = rows.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("everywhere"))
    counted = likely.join(everywhere, "word").join(tested, "identifier").withColumns({
        "without": F.col("everywhere") - F.col("rows"), "usual": F.col("held") / F.lit(float(max(1, rows.count())))})
    n = F.col("with") + F.col("without")
    share = F.col("with") / n
    lowest = (share + z2 / (2 * n) - F.sqrt(z2 * (share * (1 - share) / n + z2 / (4 * n * n)))) / (1 + z2 / n)
    # more than one of all words tried would show by chance, and more than half of what was unknown
    surprise = F.col("with") * (F.log2(share) - F.log2("usual")) + F.when(F.col("without") == 0, 0.0).otherwise(
        F.col("without") * (F.log2(1 - share) - F.log2(1 - F.col("usual"))))
    reveals = counted.where((-F.log2(lowest) <= F.least(F.lit(doubt), -F.log2("usual") / 2))
                            & (surprise >= F.log2(F.col("tested") / (1 - confidence))))
    return judged.select("text_hash", "identifier").join(reveals.select("identifier", "word"), "identifier") \
        .groupBy("text_hash").agg(F.sort_array(F.collect_set("word")).alias("words"))


def sanitise(docs: DataFrame, text: str = "text", found: str = "private", doubt: float = 1.0,
             confidence: float = 0.9) -> DataFrame:
    """``docs`` with personal data removed from ``text``, and a column ``found`` with
    its spans in the original text: structs (start, rank, end, kind, value).

    Kinds are ``email``, ``ip``, ``card``, ``phone``, and ``number`` and ``word`` for
    revealing words: those that, with the given confidence, leave at most ``doubt``
    bits unknown about an identifier of the text.  Null texts stay null and have no spans; repeated rows are
    treated alike; other columns are kept, but one named ``found`` is replaced; an
    empty table stays empty.
    """
    revealing = stored(revealing_words(docs, text, doubt, confidence), "pii-revealing")
    docs = docs.drop(found)
    names = docs.columns
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kinds = identifiers(F.col("text"))
    if not revealing.isEmpty():
        rows = rows.withColumn("text_hash", F.xxhash64("text")).join(revealing, "text_hash", "left")
        pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("words", "|"), F.lit(r")(?![\p{L}\p{N}])"))
        rows = rows.withColumn("pattern", F.coalesce(pattern, F.lit("(?!)")))
        words = spans.find(F.col("text"), F.col("pattern"), F.col("words").isNotNull())
        kinds |= {"number": F.filter(words, lambda s: s["value"].rlike("[0-9]")),
                  "word": F.filter(words, lambda s: ~s["value"].rlike("[0-9]"))}
    inside = lambda s: F.exists("found", lambda b: b["kind"].isin(KINDS) & (b["start"] <= s["start"]) & (s["start"] < b["end"]))
    rows = rows.withColumn("found", spans.label(kinds))
    if len(kinds) > len(KINDS):
        rows = rows.withColumn("found", F.filter("found", lambda s: s["kind"].isin(KINDS) | ~inside(s)))
    put = F.create_map(*(F.lit(x) for kind in [*KINDS, "number"] for x in (kind, f"<{kind}>")), F.lit("word"), F.lit(""))
    clean = F.when(F.col("row")[text].isNotNull(), spans.replace(F.col("text"), F.col("found"), put))
    return rows.select(*(clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in names), F.col("found").alias(found))
