"""Removal of near-duplicate lines across documents, keeping one of each kind.

Lines are compared by their sets of character shingles, and a line's signature comes
from the whole set.  Each of 64 ranges of hash values gives its smallest value,
empty ranges borrow from the next, and bands of these values make candidates; a
band takes its values from distant ranges, which rarely borrow the same one.
Candidates are verified exactly, on all shingles of both lines: first against the
first and the last line of their bucket, which connects most of it at a cost that grows
with its size, then against all others of the bucket that aren't connected with them
yet.  Verified links are joined to components, and one line of each stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.components import components
from shopstream.llm.stored import stored

SHINGLE = 8
BANDS, ROWS = 12, 4
#: Bounds of a block, whose lines are compared in one task with those of another: lines, and shingles of all its lines.
BLOCK_LINES, BLOCK_SHINGLES = 1024, 1 << 20


def _range(value: Column) -> Column:
    """Which of 64 ranges a hash value lies in, from the lowest up."""
    return F.shiftright(value, 58) + 32


def band_values(lines: DataFrame) -> DataFrame:
    """Add ``bands`` to rows with a ``line`` that isn't blank."""
    before = lambda column, i: F.coalesce(_range(F.get(column, i - 1)), F.lit(-1))
    lines = lines.withColumn("hashes", F.sort_array(shingles(F.col("line"))))
    # in the sorted hashes, a range's smallest value differs from the one before in the bits that name the range
    lines = lines.withColumn("lows", F.concat(F.slice("hashes", 1, 1), F.filter(
        "hashes", lambda h, i: F.shiftrightunsigned(h.bitwiseXOR(F.get("hashes", i - 1)), 58) > 0)))
    filled = F.concat(F.flatten(F.transform("lows", lambda h, i: F.array_repeat(h, (_range(h) - before(F.col("lows"), i)).cast("int")))),
                      F.array_repeat(F.get("lows", F.lit(0)), (63 - _range(F.element_at("lows", -1))).cast("int")))
    lines = lines.withColumn("filled", filled)
    bands = F.array(*(F.xxhash64(F.lit(b), *(F.get("filled", F.lit(b + 64 // ROWS * r)) for r in range(ROWS))) for b in range(BANDS)))
    return lines.withColumn("bands", bands).drop("hashes", "lows", "filled")


def shingles(line: Column) -> Column:
    """Hashes of all runs of ``SHINGLE`` characters, repeats included; a shorter line is one run."""
    wide = F.encode(line, "UTF-16BE")  # two bytes a character, so that each run is found at once
    last = F.greatest((F.length(wide) / 2).cast("int") - SHINGLE, F.lit(0))
    return F.transform(F.array(wide), lambda w: F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.substring(w, i * 2 + 1, F.lit(2 * SHINGLE)))))[0]


def alike(left: Column, right: Column, similarity: float) -> Column:
    """Whether the lines' sets of shingles have at least this Jaccard similarity."""
    # lambda variables hold what would be computed again at each use
    sets = F.array(F.struct(shingles(left).alias("left"), shingles(right).alias("right")))
    return F.exists(sets, lambda s: F.size(F.array_intersect(s["left"], s["right"]))
                    >= similarity * F.size(F.array_union(s["left"], s["right"])) - 1e-9)


def verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (a, b) of line hashes whose lines are alike."""
    return pairs.join(texts.select(F.col("line_hash").alias("a"), F.col("line").alias("left")), "a") \
        .join(texts.select(F.col("line_hash").alias("b"), F.col("line").alias("right")), "b") \
        .where(alike(F.col("left"), F.col("right"), similarity)).select("a", "b")


def remaining_links(members: DataFrame, groups: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between components that hold alike lines of one band.

    All pairs of lines of a band that aren't in one component yet are compared.  A large
    band is dealt out as pairs of blocks of bounded size, so no task holds it whole.
    """
    known = members.join(groups, members["line_hash"] == groups["id"], "left").select(
        "band", "line_hash", F.coalesce("component", "line_hash").alias("kind"))
    apart = known.groupBy("band").agg(F.min("kind").alias("least"), F.max("kind").alias("most")).where("least < most")
    known = stored(known.join(apart, "band").select("band", "line_hash", "kind"), "line-apart")
    sets = stored(texts.join(known.select("line_hash").distinct(), "line_hash", "left_semi")
                  .select("line_hash", F.array_distinct(shingles(F.col("line"))).alias("shingles"))
                  .withColumn("size", F.size("shingles")), "line-sets")
    blocks = known.join(sets.select("line_hash", "size"), "line_hash").groupBy("band") \
        .agg(F.ceil(F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count("*") / BLOCK_LINES)).cast("int").alias("blocks"))
    dealt = known.join(blocks, "band").withColumn("block", F.pmod(F.xxhash64("line_hash"), "blocks").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).join(sets, "line_hash") \
        .select("band", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "line_hash", "kind", "size", "shingles")

    # each pair once: between two blocks, or within one
    once = "(l.block < r.block OR l.i = l.j AND l.line_hash < r.line_hash) AND l.kind <> r.kind"
    # sets of very different sizes can't be alike, which spares the comparison
    near = F.least("l.size", "r.size") >= similarity * F.greatest("l.size", "r.size") - 1e-9
    common = F.size(F.array_intersect("l.shingles", "r.shingles"))
    enough = common * (1 + similarity) >= similarity * (F.col("l.size") + F.col("r.size")) - 1e-9
    same_task = F.expr("l.band = r.band AND l.i = r.i AND l.j = r.j")
    return dealt.alias("l").join(dealt.alias("r"), same_task & F.expr(once) & near & enough) \
        .select(F.greatest("l.kind", "r.kind").alias("a"), F.least("l.kind", "r.kind").alias("b")).distinct()


def deduplicate(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """Add ``n_lines`` and ``dropped_lines`` (positions from 0) to ``docs``.

    Of lines whose shingle sets have a Jaccard similarity of at least ``similarity``,
    directly or through others, the one in the document with the smallest key
    stays, there the first.  Blank lines always stay.  A null text has no lines;
    a null key counts as the smallest; repeated rows of key and text are treated
    alike; columns of these names are replaced; an empty table stays empty.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "dropped_lines")]
    docs = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), F.xxhash64(F.col(text)).alias("text_hash"))
    split = docs.select(F.col("row")[key].alias("key"), "text_hash", F.posexplode(F.split(F.col("row")[text], "\n")).alias("pos", "line")) \
        .where(F.trim("line") != "").withColumn("line_hash", F.xxhash64("line"))
    lines = stored(band_values(split).drop("line"), "line-signatures")

    banded = lines.select("line_hash", F.explode("bands").alias("band")).repartition("band")  # one shuffle for both uses
    ends = banded.groupBy("band").agg(F.min("line_hash").alias("low"), F.max("line_hash").alias("high")).where("low < high")
    buckets = stored(banded.join(ends, "band").distinct(), "line-buckets")
    pairs = stored(buckets.select(F.col("line_hash").alias("a"), F.explode(F.array("low", "high")).alias("b"))
                   .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "line-pairs")
    # written, so that Spark knows its size and chooses the join by it
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("line_hash")).distinct(), "line-wanted")
    texts = stored(split.select("line_hash", "line").join(wanted, "line_hash", "left_semi").groupBy("line_hash")
                   .agg(F.min("line").alias("line")), "line-texts")
    links = stored(verified(pairs, texts, similarity), "line-links")
    # the first and last line of each bucket have been compared with all others
    inner = buckets.where("line_hash <> low AND line_hash <> high").select("band", "line_hash")
    further = stored(remaining_links(inner, components(links), texts, similarity), "line-links")
    groups = components(links.union(further))

    # only lines that occur again or have links can be dropped
    again = lines.groupBy("line_hash").count().where("count > 1").select("line_hash").union(groups.select("id")).distinct()
    lines = stored(lines.drop("bands").join(again, "line_hash", "left_semi"), "line-repeats")
    first = lines.groupBy("line_hash").agg(F.min(F.struct("key", "text_hash", "pos")).alias("first"))
    kinds = first.join(groups, first["line_hash"] == groups["id"], "left").select(
        "line_hash", "first", F.coalesce("component", "line_hash").alias("kind"))
    kept = kinds.groupBy("kind").agg(F.min("first").alias("kept"))
    verdict = kinds.join(kept, "kind").select("line_hash", "kept")
    dropped = lines.join(verdict, "line_hash").where(~F.struct("key", "text_hash", "pos").eqNullSafe(F.col("kept"))) \
        .groupBy("key", "text_hash").agg(F.sort_array(F.collect_set("pos")).alias("dropped_lines"))
    return docs.join(dropped, (docs["text_hash"] == dropped["text_hash"]) & docs["row"][key].eqNullSafe(dropped["key"]), "left") \
        .select(*(F.col("row")[c].alias(c) for c in names), F.coalesce(F.size(F.split(F.col("row")[text], "\n")), F.lit(0)).alias("n_lines"),
                F.coalesce("dropped_lines", F.array().cast("array<int>")).alias("dropped_lines"))


def without_dropped(text: str = "text") -> Column:
    """The text of a row of ``deduplicate`` without its dropped lines."""
    kept = F.filter(F.split(F.col(text), "\n"), lambda line, i: ~F.array_contains("dropped_lines", i))
    return F.when(F.size("dropped_lines") > 0, F.array_join(kept, "\n")).otherwise(F.col(text))
