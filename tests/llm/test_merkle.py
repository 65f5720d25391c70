"""The manifest against a plain construction of the same trees."""

import hashlib

import pytest
from pyspark.sql import functions as F

from shopstream.llm import merkle

SCHEMA = "id long, part string, text string, row string, siblings int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves, fanout):
    """(root, siblings on the path of each leaf)"""
    paths, spans, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        parents = []
        for at in range(0, len(nodes), fanout):
            run = nodes[at:at + fanout]
            for slot in range(len(run)):
                for i in spans[at + slot]:
                    paths[i] += run[:slot] + run[slot + 1:]
            parents.append(sha(*run))
        spans = [sum(spans[at:at + fanout], []) for at in range(0, len(nodes), fanout)]
        nodes = parents
    return nodes[0], paths


def expected(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(*row[:3])))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [tree([one[2] for one in sorted(groups[name])], fanout) for name in names]
    root, above = tree([subroot for subroot, _ in trees], fanout)
    return sorted((one[2], subroot, root, sha(*path, *further)) for name, (subroot, paths), further in zip(names, trees, above)
                  for one, path in zip(sorted(groups[name]), paths))


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_manifest_equals_a_plain_one(spark, fanout):
    rows = [(i, "hot", f"text {i}", "kept", i) for i in range(70)]
    rows += [(1, None, None, None, 0), (2, None, "é", None, 0), (3, "Z", "", "", 0), (4, "é", "alone", "x", 1)]
    rows += [(5, "twice", "same", "x", 1), (5, "twice", "same", "x", 1), (5, "twice", "other", "x", 1), (None, "twice", "no key", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    made = merkle.manifest(docs.withColumn("leaf", merkle.digest(*map(F.col, ("id", "part", "text")))),
                           "id", "part", fanout=fanout)
    assert made.columns == ["id", "part", "text", "row", "leaf", "subroot", "root", "siblings"]
    found = made.select("leaf", "subroot", "root", F.sha2(merkle.proof_text("siblings"), 256), merkle.fold(F.col("leaf"), "siblings")).collect()
    assert sorted(tuple(r[:4]) for r in found) == expected(rows, fanout)
    assert all(r[4] == r["root"] for r in found)


def test_a_changed_row_gives_another_root(spark):
    docs = spark.range(40).select("id", (F.col("id") % 3).alias("part"), merkle.digest(F.col("id")).alias("leaf"))
    changed = F.when(F.col("id") == 7, merkle.digest(F.lit("changed"))).otherwise(F.col("leaf"))
    made = merkle.manifest(docs, "id", "part").withColumn("same", merkle.fold(changed, "siblings") == F.col("root"))
    assert [r["id"] for r in made.where("NOT same").collect()] == [7]


def test_one_row_and_no_row(spark):
    docs = spark.range(1).select("id", F.lit("x").alias("part"), merkle.digest(F.col("id")).alias("leaf"))
    row = merkle.manifest(docs, "id", "part").first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["siblings"] == []
    assert merkle.manifest(docs.where("id > 5"), "id", "part").count() == 0
