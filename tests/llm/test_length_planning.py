"""Packing planned on lengths: against best fit over single documents, and every token in one place."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hisab.llm.length_planning import pack_by_length, plan_slots
from hisab.llm.packing import token_ids
from hisab.llm.token_counts import tokenizer_file


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Contents of the sequences when each document, longest first, goes where the least room is left for it."""
    sequences: list[list[int]] = []
    for n in sorted(lengths, reverse=True):
        fitting = [s for s in sequences if sum(s) + n <= size]
        if fitting:
            max(fitting, key=sum).append(n)
        else:
            sequences.append([n])
    return sequences


@pytest.mark.parametrize("seed", range(12))
def test_plan_equals_best_fit_over_documents(seed):
    random = np.random.default_rng(seed)
    size = int(random.integers(5, 60))
    lengths = random.integers(1, size + 1, int(random.integers(1, 150))) if seed % 3 else random.choice([1, size // 2, size // 3 + 1], 120)
    lengths = [int(n) for n in lengths]
    plan, counts = plan_slots(Counter(lengths), size), Counter(lengths)
    planned = defaultdict(list)
    for length, n in counts.items():
        own = plan[plan[:, 0] == length]
        for rank in range(n):
            _, first, sequence, each, offset = own[np.searchsorted(own[:, 1], rank, side="right") - 1]
            ahead, within = divmod(rank - first, each)
            planned[sequence + ahead].append((offset + within * length, length))
    for places in planned.values():  # gapless from 0, within the size
        places.sort()
        assert [at for at, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
        assert sum(n for _, n in places) <= size
    assert sorted(sum(n for _, n in p) for p in planned.values()) == sorted(map(sum, best_fit(lengths, size)))


def test_plan_does_not_grow_with_the_corpus():
    counts = {n: 1 + 7919 * n % 100 for n in range(1, 2049)}
    small, large = (len(plan_slots({k: v * m for k, v in counts.items()})) for m in (1, 1_000_000))
    assert large < 2 * small + 4096


def test_every_token_has_one_place(spark):
    path = tokenizer_file("word_bpe_49k.json")
    words = "The ledger holds many small entries of each month".split()
    texts = [" ".join(words[i % 9] for i in range(n * 7 % 300)) for n in range(150)] + [None, "", " ", "same text"] * 3 + ["long words " * 3000]
    docs = spark.createDataFrame([(i % 140, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumns(
        {"length": F.lit("x"), "task": F.lit("y"), "rank": F.lit("z")}).repartition(5)
    rows = pack_by_length(docs, path, size=256, end_id=0).collect()
    wanted = Counter()
    for i, text in enumerate(texts):
        ids = token_ids(text or "", path, 0)
        wanted.update((i % 140, s // 256, s, len(ids[s:s + 256]), zlib.crc32(ids[s:s + 256].tobytes())) for s in range(0, len(ids), 256))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == wanted
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]] and sum(places[-1]) <= 256
    assert len(sequences) == len(best_fit([r.length for r in rows], 256))
    assert pack_by_length(docs.limit(0), path).count() == 0


def test_whole_table_needs_few_sequences(spark):
    from hisab.llm.length_planning import planned_documents

    rows = planned_documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).agg(
        F.count_distinct("sequence_id").alias("n"), F.sum("length").alias("tokens")).first()
    assert rows.n <= 1.01 * rows.tokens / 2048 + 1
