"""The toxicity model on made-up sentences: insults are invented words that stand only in toxic texts."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hisab.llm.toxicity import DECAY, POWER, Landmarks, held_out, parts_of, score_toxicity, train, words_of

INSULTS = ["grumplix", "snorvak", "bludgit", "twerpok"]


def sentences(n, seed):
    random = np.random.default_rng(seed)
    words = ["".join(random.choice(list("aeioulmnrst"), random.integers(2, 8))) for _ in range(400)]
    for i in range(n):
        text = list(random.choice(words, random.integers(8, 40)))
        toxic = int(i % 5 == 0)
        for _ in range(3 * toxic):
            text.insert(int(random.integers(len(text))), str(random.choice(INSULTS)))
        yield " ".join(text), toxic


@pytest.fixture(scope="module")
def model(spark):
    return train(spark.createDataFrame([*sentences(600, 1), (None, 0), ("x", None)], "text string, toxic int"))


def test_held_out_texts_and_disguised_insults(model):
    texts, labels = zip(*sentences(200, 1), strict=True)
    found = model.probabilities(model.decide(list(texts), {})) >= 0.3
    assert (found == np.array(labels, bool)).mean() > 0.95
    decisions = model.decide(["snorvak", "snor-vak", "snoorvak", "SNORVAK!", "mantel"], {})
    assert decisions[:4].min() > decisions[4] and "snorvak" in words_of("you s n o r v a k there")


def plain_kernel(one: str, other: str) -> float:
    """The kernel by listing every triple of letters that spans at most six places."""
    def triples(word):
        return [("".join(word[i] for i in at), DECAY ** (at[2] - at[0] + 1)) for at in combinations(range(len(word)), 3) if at[2] - at[0] <= 5]

    a, b = triples(one), triples(other)
    length = lambda found: sum(w * w for _, w in found) ** 0.5
    return (sum(v * w for s, v in a for t, w in b if s == t) / (length(a) * length(b))) ** POWER


def test_kernel_equals_listing_all_subsequences():
    words, landmarks = ["^clown$", "^cl0own$", "^banana$", "^ab$"], ["^clowns$", "^mat$", "^ananas$"]
    found = Landmarks.of(landmarks).kernels(words)
    assert np.allclose(found, [[plain_kernel(w, m) for m in landmarks] for w in words], atol=1e-5)
    assert "idiot" in words_of("You i.d-i*ot!") and parts_of("x" * 60) == ["^" + "x" * 23, "x" * 24, "x" * 13 + "$"]


def test_odd_rows(make_documents, model):
    texts = [None, "", "!!", "grumplix " * 20_000, "a" * 100_000, "snorvak you bludgit twerpok", "snorvak you bludgit twerpok"]
    rows = score_toxicity(make_documents([(i // 2, t) for i, t in enumerate(texts)]).coalesce(1), model).collect()
    assert len(rows) == 7 and all(0 <= r.score <= 1 for r in rows) and rows[5].score == rows[6].score > 0.3 > rows[0].score
    assert score_toxicity(make_documents([]), model).count() == 0


def test_without_labels_of_both_kinds(spark, make_documents):
    flat = train(spark.createDataFrame([("a b c", 0)] * 3, "text string, toxic int"))
    assert score_toxicity(make_documents([(1, "grumplix")]), flat).first().score < 0.5
    assert 150 < spark.range(1000).filter(held_out(F.col("id"))).count() < 350
