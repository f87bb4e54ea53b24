"""Vector codes: trees against comparing every part with every entry."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hisab.llm.vector_codes import BallTree, coded_embeddings, compress_vectors


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by comparing everything."""
    points = vectors.reshape(len(vectors), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()

    def assign():
        squared = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        return squared.argmin(axis=2), squared.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(parts):
            for e in range(books.shape[1]):
                own = points[codes[:, p] == e, p]
                if len(own):
                    books[p, e] = [int(x) // len(own) for x in own.sum(axis=0)]
    return *assign(), books


@pytest.mark.parametrize("seed", range(6))
def test_tree_gives_each_point_its_first_nearest_entry(seed):
    random = np.random.default_rng(seed)
    n = int(random.integers(1, 900))
    points = random.integers(-3, 4, (n, 3)) if seed % 2 else random.integers(-9999, 9999, (n, 4))  # few values: many ties
    points[: n // 3] = points[0]
    entries = random.permutation(points)[:int(random.integers(1, 17))]
    squared = ((points[:, None] - entries) ** 2).sum(axis=2)
    tree = BallTree(points)
    codes, errors = tree.codes(entries)
    assert (codes == squared.argmin(axis=1)).all() and (errors == squared.min(axis=1)).all()
    totals = tree.totals(entries)
    for e in range(len(entries)):
        assert (totals[e] == [*points[codes == e].sum(axis=0), (codes == e).sum()]).all()


def test_most_points_go_by_whole_balls():
    random = np.random.default_rng(1)
    middles = random.integers(-100_000, 100_000, (16, 8))
    points = middles[random.integers(0, 16, 4000)] + random.integers(-500, 500, (4000, 8))
    _, _, compared, _ = BallTree(points).assign(middles)
    assert len(compared) < 400


def test_codes_equal_those_of_comparing_all(spark):
    random = np.random.default_rng(3)
    vectors = random.integers(-2000, 2000, (700, 12))
    vectors[100:300] = vectors[5]
    rows = [(i, int(v[0]) % 3 or None, [int(x) for x in v]) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([*rows, (900, 1, None), (901, 1, [1, 2])], "vec_id long, label int, v array<long>").withColumns(
        {"ids": F.lit(1), "trees": F.lit("x")}).repartition(3)
    found, books = compress_vectors(frame, parts=4, entries=7, rounds=3)
    codes, errors, wanted = plain_codes(vectors, 4, 7, 3)
    assert (books == wanted).all()
    assert {r.vec_id: (r.label, r.code, r.error) for r in found.collect()} == {
        i: (label, codes[i].tolist(), errors[i]) for i, label, _ in rows}
    few, books = compress_vectors(frame.filter("vec_id < 3"), parts=4, entries=7)
    assert books.shape == (4, 3, 3) and {r.error for r in few.collect()} == {0}
    assert compress_vectors(frame.limit(0), parts=4)[0].count() == 0


def test_embeddings_with_nulls(spark, odd_dir):
    rows = coded_embeddings(spark, odd_dir).collect()
    kept = [r for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").orderBy("vec_id").collect()
            if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    codes, errors, _ = plain_codes(np.floor(np.array([r.embedding for r in kept]) * 4096).astype(np.int64), 8, 16, 6)
    by_label: dict = {}
    for r, e in zip(kept, errors, strict=True):
        by_label[r.label] = by_label.get(r.label, 0) + e
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in rows) == sorted(
        (r.vec_id, "".join(f"{x:02x}" for x in c), e, by_label[r.label]) for r, c, e in zip(kept, codes, errors, strict=True))
    assert len({r.codebooks_sha256 for r in rows}) == 1
