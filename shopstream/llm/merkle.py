"""Merkle manifest of a table: one root for all rows, and a proof for each.

The rows of each group, in the order of a key, are the leaves of a tree in which
every ``fanout`` successive nodes become one; the groups' roots, in the order of
the groups, are the leaves of the tree above.  On every level the first node of a
run is joined with its siblings by their computed indices (for pairs, its own with
the last bit flipped), and gives the parent.  On the way down, each node takes its
siblings from its parent.  Indices are unique, so a group that holds most rows is
spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.stored import stored

#: What stands before and after a node among its siblings, from the leaf's level up.
SIBLINGS = "array<struct<before:string,after:string>>"


def digest(*values: Column) -> Column:
    """SHA-256 of the values as text, each after its length in bytes, a null as ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, siblings: Column | str) -> Column:
    """The root that follows from a leaf and the siblings of its path."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_text(siblings: Column | str) -> Column:
    """The digests of all siblings of a path, from the leaf's level up, left to right."""
    return F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), "")


def manifest(rows: DataFrame, key: str, group: str, leaf: str = "leaf", fanout: int = 16) -> DataFrame:
    """Add ``subroot`` (of the row's group), ``root`` and ``siblings`` to ``rows``.

    ``leaf`` holds each row's digest.  Leaves are ordered by ``key``, then by digest, so
    repeated keys and rows have their places too; a null key comes first, and so does
    the group of null.  The only leaf of a group is its subroot, and the only subroot
    is the root.  Other columns stay, columns of the new names are replaced, and an
    empty table stays empty.  Select what is needed: the rows are sorted whole.
    """
    columns = [c for c in rows.columns if c not in ("subroot", "root", "siblings")]
    packed = rows.select(F.struct(*columns).alias("row"), F.col(leaf).alias("digest"), F.col(group).alias("part_of"), F.col(key).alias("key"))
    levels = _climb(_number(packed).drop("part_of", "key"), fanout)

    subroots = levels[0].where("size = 1").select("tree", "digest")
    for level in levels[1:]:
        subroots = subroots.union(level.where("size = 1").select("tree", "digest"))
    above = _climb(_number(subroots.select(F.struct("tree").alias("row"), "digest", F.lit(0).alias("part_of"), F.col("tree").alias("key"))), fanout)
    top = above[-1].where("size = 1").select("tree", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
                                             F.array().cast(SIBLINGS).alias("siblings"))
    roots = _descend(above, top, fanout).select("row.tree", F.col("digest").alias("subroot"), "root", "siblings")
    return _descend(levels, stored(roots, "merkle-subroots"), fanout).select("row.*", "subroot", "root", "siblings")


def _number(rows: DataFrame) -> DataFrame:
    """Add ``tree`` (a number for each ``part_of``, in its order), ``idx`` (place in the tree) and ``size`` (of the tree).

    Rows are sorted by range, and every partition's rows counted, so no task sees a whole group.
    """
    order = [F.asc_nulls_first("part_of"), F.asc_nulls_first("key"), F.asc_nulls_first("digest")]
    ordered = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "merkle-order") \
        .withColumn("slice", F.shiftright("at", 33))
    slices = ordered.groupBy("slice", "part_of").agg(F.min("at").alias("low"), F.count("*").alias("rows"))
    tree = Window.partitionBy("part_of")
    earlier = F.coalesce(F.sum("rows").over(tree.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slices = slices.select(F.col("slice").alias("in_slice"), F.col("part_of").alias("in_part"), F.min("low").over(tree).alias("tree"),
                           F.sum("rows").over(tree).alias("size"), (earlier - F.col("low")).alias("shift"))
    return ordered.join(slices, (F.col("slice") == F.col("in_slice")) & F.col("part_of").eqNullSafe(F.col("in_part"))) \
        .withColumn("idx", F.col("at") + F.col("shift")).drop("at", "slice", "in_slice", "in_part", "shift")


def _climb(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The nodes of every level, from the leaves up; those above have the digests of their ``children``."""
    levels = [stored(leaves.withColumn("children", F.lit(None).cast("array<string>")), "merkle-leaves")]
    largest = levels[0].agg(F.max("size")).first()[0] or 0
    while largest > 1:
        nodes = levels[-1].where("size > 1").select("tree", "idx", "size", "digest")
        last = F.least(F.lit(fanout - 1), F.col("size") - F.col("idx") - 1)
        runs = nodes.where(F.col("idx") % fanout == 0).select("tree", F.col("idx").alias("first"), "size", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("slot"))
        siblings = nodes.select("tree", "idx", "digest")
        parents = runs.withColumn("idx", F.col("first") + F.col("slot")).join(siblings, ["tree", "idx"]) \
            .groupBy("tree", "first", "size").agg(F.sort_array(F.collect_list(F.struct("slot", "digest")))["digest"].alias("children"))
        levels.append(stored(parents.select(
            "tree", (F.col("first") / fanout).cast("long").alias("idx"), F.ceil(F.col("size") / fanout).alias("size"),
            F.sha2(F.array_join("children", ""), 256).alias("digest"), "children"), "merkle-level"))
        largest = -(-largest // fanout)
    return levels


def _descend(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The leaves with what their trees' ``tops`` carry, and the siblings on their path to it."""
    alone = tops.select(F.col("tree").alias("of"), F.lit(-1).cast("long").alias("parent"), F.lit(None).cast("array<string>").alias("run"),
                        F.col("siblings").alias("further"), "subroot", "root")
    parents = alone
    for number in range(len(levels) - 1, -1, -1):
        slot = (F.col("idx") % fanout).cast("int")
        own = F.struct(F.array_join(F.slice("run", F.lit(1), slot), "").alias("before"),
                       F.array_join(F.slice("run", slot + 2, F.lit(fanout)), "").alias("after"))
        parent = F.when(F.col("size") == 1, -1).otherwise((F.col("idx") / fanout).cast("long"))
        placed = levels[number].join(parents, (F.col("tree") == F.col("of")) & (parent == F.col("parent"))) \
            .withColumn("siblings", F.when(F.col("run").isNull(), F.col("further")).otherwise(F.concat(F.array(own), "further"))) \
            .drop("of", "parent", "run", "further")
        if number:
            parents = alone.union(placed.select("tree", "idx", "children", "siblings", "subroot", "root"))
    return placed
