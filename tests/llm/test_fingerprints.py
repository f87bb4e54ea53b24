"""Fingerprints against the exact generalised Jaccard similarity of small texts."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from hisab.llm.shingles import shingle_hashes, word_hashes
from hisab.llm.weighted_samples import fingerprint_documents, fingerprint_text, likeness, weighted_samples


def test_collision_rate_is_the_generalised_jaccard_similarity():
    random = np.random.default_rng(5)
    errors = []
    for _ in range(60):
        terms = np.sort(random.integers(1 << 62, size=80, dtype=np.uint64))
        one, other = random.integers(0, 6, 80), random.integers(0, 6, 80)
        other[:40] = one[:40]
        exact = np.minimum(one, other).sum() / np.maximum(one, other).sum()
        found = [weighted_samples(terms[w > 0], w[w > 0]) for w in (one, other)]
        errors.append((found[0] == found[1]).mean() - exact)
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.1


def test_words_do_not_depend_on_their_place_or_case():
    text = "One, two  ÉTÉ one " + "x" * 70_000 + " two"
    words = word_hashes(text)
    assert len(words) == 6 and words[0] == words[3] and words[1] == words[5] and words[0] != words[1]
    assert words[2] == word_hashes("été")[0]
    assert len(shingle_hashes(text)) == 2 and len(shingle_hashes("a b")) == 1 and len(shingle_hashes(" !")) == 0


def test_columns_and_odd_texts(make_documents):
    texts = ["a b c d e f g", "A b, c d e f g", None, "", "!!", "zz " * 30_000, "a b c d e f g"]
    rows = (fingerprint_documents(make_documents([(i // 2, t) for i, t in enumerate(texts)])
                                  .withColumn("fingerprint", F.lit("old")).coalesce(1)).collect())
    prints = [r.fingerprint for r in rows]
    assert prints == [fingerprint_text(t) for t in texts]
    assert prints[0] == prints[1] == prints[6] and prints[2] == prints[3] == prints[4] != prints[0]
    assert fingerprint_documents(make_documents([])).count() == 0


def test_likeness(spark):
    one, other = fingerprint_text("a b c d e f"), fingerprint_text("q r s t u v")
    row = spark.createDataFrame([(one, other)], "a string, b string").select(
        likeness(F.col("a"), F.col("a")).alias("same"), likeness(F.col("a"), F.col("b")).alias("other")).first()
    assert row.same == 1 and row.other < 0.1 and Counter(one) != Counter()
