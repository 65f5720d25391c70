"""Vector searches against comparisons of all pairs (made-up vectors)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.llm import cap_filters, topk_search
from shopstream.llm.components import components


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(5)
    base = random.standard_normal((700, 16))
    base[:150] = base[0] + random.standard_normal((150, 16)) * 0.12
    return [[float(x) for x in v] for v in base] + [[float(x) for x in base[3]]] * 2


def test_links_are_right_and_nearly_all_found(spark, vectors, monkeypatch):
    monkeypatch.setattr(cap_filters, "BLOCK_VECTORS", 64)  # several blocks in a filter
    odd = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16]
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)] + [(None, None, None)], "vec_id long, embedding array<double>, id string")
    found = {r["vec_id"]: r for r in cap_filters.link_vectors(df).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.95).sum(1) - 1
    got = np.array([found[i]["n_links"] for i in range(len(vectors))])
    assert (got <= true).all() and got.sum() >= 0.97 * true.sum() > 0
    assert found[700]["component_id"] == found[3]["component_id"] and not found[700]["kept"]
    assert all(found[len(vectors) + i]["n_links"] == 0 and found[len(vectors) + i]["kept"] for i in range(4))
    assert cap_filters.link_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("total", [20_000, 2_000_000])
def test_similar_pairs_share_a_filter_whatever_the_number_of_vectors(total):
    random = np.random.default_rng(11)
    left, noise = random.standard_normal((2, 1000, 64))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    noise -= (noise * left).sum(1, keepdims=True) * left
    right = 0.95 * left + np.sqrt(1 - 0.95**2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    words, least, books = cap_filters.plan_filters(64, total, 0.95)
    listed = [[np.concatenate(x) for x in zip(*(cap_filters.list_filters(v, words, least, b) for b in range(books)))] for v in (left, right)]
    assert np.mean([len(np.intersect1d(x, y)) > 0 for x, y in zip(*listed)]) > 0.97


def test_best_matches_are_exact_with_ties_to_the_smaller_key(spark, vectors, monkeypatch):
    monkeypatch.setattr(topk_search, "RANGE", 256)
    monkeypatch.setattr(topk_search, "BLOCK", 16)
    values = [[int(np.floor(2 * x)) for x in v] for v in vectors]
    df = spark.createDataFrame(list(enumerate(values)) + [(9000, None), (9020, [None] * 16), (9040, []), (None, values[0])], "vec_id long, values array<long>")
    found = topk_search.search(df, F.col("vec_id") % 20 == 0, k=7)
    got = sorted(tuple(r) for r in found.select("query_id", "rank", "vec_id", "score").collect())
    matrix, ids = np.array(values), np.arange(len(values))
    expected = []
    for q in range(0, len(values), 20):
        scores = matrix @ matrix[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:7]
        expected += [(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)]
    assert got == expected
    assert topk_search.search(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(60)] + [(200, i) for i in range(201, 260)] + [(500, 500), (7, 3), (3, 7)]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 200 for i in range(200, 260)} | {500: 500}
