"""Links and classes against all pairs of made-up texts."""

from math import comb

import numpy as np
import pytest

from hisab.llm import ngram_join
from hisab.llm.graphs import connected_components
from hisab.llm.ngram_join import HASHES, candidate_links, least_matches, link_similar
from hisab.llm.shingles import shingle_hashes


def expected(rows):
    sets = [set(shingle_hashes(t or "").tolist()) for _, t in rows]
    links, roots = [0] * len(rows), list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if (rows[i][1] or "") == (rows[j][1] or "") or (a and len(a & sets[j]) >= 0.8 * len(a | sets[j]) - 1e-9):
                links[i] += 1
                links[j] += 1
                low, high = sorted((roots[i], roots[j]))
                roots = [low if r == high else r for r in roots]
    first = {r: min(rows[i][0] for i in range(len(rows)) if roots[i] == r) for r in set(roots)}
    return sorted((d, first[r], n) for (d, _), r, n in zip(rows, roots, links, strict=True))


def texts(seed):
    random = np.random.default_rng(seed)
    words = np.array([f"w{i}" for i in range(500)])
    for group in range(12):
        base = random.choice(words, 120)
        for _ in range(int(random.integers(1, 12))):
            text = base.copy()
            text[random.integers(0, 120, int(random.integers(0, 6)))] = "edit"
            yield " ".join(text)
        yield f"short {group % 3}"
    yield from [None, "", "!!", "!!", "?", "one two three four five six " * 4000]


def test_links_equal_all_pairs(make_documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "PART_ROWS", 4)  # so that groups are split over tasks
    monkeypatch.setattr(ngram_join, "BUCKET_ROWS", 3)
    rows = list(enumerate(texts(2), 5))
    found = link_similar(make_documents(rows).repartition(3)).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in found) == expected(rows)


@pytest.mark.parametrize("part_rows", [2, 4_096])
def test_all_texts_of_a_bucket_are_compared(spark, monkeypatch, part_rows):
    monkeypatch.setattr(ngram_join, "BUCKET_ROWS", part_rows)
    codes = np.random.default_rng(1).integers(256, size=(9, HASHES), dtype=np.uint8)
    codes[5], codes[7] = codes[3], codes[2]  # neither pair has the smallest or the largest key
    texts = spark.createDataFrame([(i, bytearray(c.tobytes()), [1]) for i, c in enumerate(codes)], "key long, codes binary, bands array<long>")
    assert sorted(sorted(r) for r in candidate_links(texts, 0.8).collect()) == [[2, 7], [3, 5]]


def test_repeated_rows_and_empty_table(make_documents):
    found = link_similar(make_documents([(1, "a b c d e f"), (1, "a b c d e f"), (2, "x")])).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links, r.n_text_links) for r in found) == [(1, 1, 1, 0), (1, 1, 1, 0), (2, 2, 0, 0)]
    assert link_similar(make_documents([])).count() == 0


def test_pruning_keeps_similar_pairs():
    least = least_matches(0.8)
    assert list(least) == sorted(least) and least[0] < 8 * 0.5 and 120 * 0.6 < least[-1] < 120 * 0.75


def test_all_pruning_steps_together_lose_few_pairs():
    step = np.array([comb(8, m) * 0.8 ** m * 0.2 ** (8 - m) for m in range(9)])
    equal = np.ones(1)  # probabilities of the numbers of equal values in a pair of similarity 0.8 that is still there
    for least in least_matches(0.8):
        equal = np.convolve(equal, step)
        equal[:least] = 0
    assert 1 - equal.sum() < 0.0001


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {(r.node, r.root) for r in connected_components(edges).collect()}
    assert found == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}
