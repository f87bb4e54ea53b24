"""Best-first search against scores of all pairs."""

import numpy as np
import pytest

from hisab.llm import metric_tree
from hisab.llm.metric_tree import MetricTree, similar_embeddings, top_inner_products


def brute(ids, vectors, query_id, query, k):
    scores = vectors @ query
    return sorted(((int(s), int(i)) for s, i in zip(scores, ids, strict=True) if i != query_id), key=lambda x: (-x[0], x[1]))[:k]


@pytest.mark.parametrize("kind", ["random", "clusters", "copies", "few"])
def test_tree_equals_all_pairs(kind):
    random = np.random.default_rng(3)
    n = 3 if kind == "few" else 3000
    vectors = random.integers(-100, 100, (n, 8))
    if kind == "clusters":
        vectors = random.integers(-100, 100, (10, 8))[random.integers(10, size=n)] + random.integers(-3, 3, (n, 8))
    if kind == "copies":
        vectors[: n // 2] = vectors[0]
    ids = random.permutation(n)
    tree = MetricTree(ids, vectors)
    for i in range(0, n, 97):
        assert tree.search(ids[i], vectors[i], 5) == brute(ids, vectors, ids[i], vectors[i], 5)


def test_blocks_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(metric_tree, "BLOCK_QUERIES", 7)
    random = np.random.default_rng(4)
    vectors = random.integers(-9, 9, (200, 4))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(900, None, "x"), (901, [1, 2], "x")]
    df = spark.createDataFrame(rows, "vec_id long, v array<long>, score string")
    found = top_inner_products(df, df.filter("vec_id % 10 = 0 or vec_id = 901"), 3).collect()
    for i in range(0, 200, 10):
        assert [(r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == i] == brute(
            np.arange(200), vectors, i, vectors[i], 3)
    assert {r.query_id for r in found} == set(range(0, 200, 10))
    assert top_inner_products(df.limit(0), df.limit(0), 3).count() == 0


def test_embeddings_table(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").toPandas()
    vectors = np.floor(np.stack(table.embedding).astype(float) * 256).astype(int)
    ids = table.vec_id.to_numpy()
    found = similar_embeddings(spark, small_dir).toPandas().sort_values(["query_id", "rank"])
    for i in np.flatnonzero(ids % 50 == 0):
        rows = found[found.query_id == ids[i]]
        assert [*zip(rows.score, rows.vec_id, strict=True)] == brute(ids, vectors, ids[i], vectors[i], 5)


def test_repeated_queries_are_searched_once(spark):
    rows = spark.createDataFrame([(i // 2, [i // 2, 1]) for i in range(40)], "vec_id long, v array<long>")
    found = top_inner_products(rows.dropDuplicates(), rows.filter("vec_id = 4"), 5).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == [19, 18, 17, 16, 15]
