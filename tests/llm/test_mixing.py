"""Every turn of the mixed order stays within one block of the target shares."""

from collections import Counter

from pyspark.sql import functions as F

from hisab.llm.mixing import earliest_deadline_turns, mix_sources


def test_deviation_is_below_one_block(spark):
    for quotas in ([1], [3, 3, 1], [1] * 9 + [91], [7, 11, 13, 2, 67], [50, 50], [333, 1, 1, 200, 465]):
        turns = spark.range(1).select(earliest_deadline_turns(F.array(*map(F.lit, quotas))).alias("t")).first().t
        counts = Counter()
        assert len(turns) == sum(quotas)
        for n, source in enumerate(turns, 1):
            counts[source] += 1
            assert all(abs(counts[i] - n * q / sum(quotas)) < 1 for i, q in enumerate(quotas))


def test_all_rows_are_kept_in_the_target_order(make_documents):
    rows = [(i, "x" * 99, ["hot", "hot", "hot", None, "b"][i % 5]) for i in range(2000)]
    odd = [(5000, None, "b"), (5000, None, "b"), (5001, "", None), (5002, "y" * 5000, "b")]
    mixed = mix_sources(make_documents([*rows, *odd]).withColumn("turn", F.lit("old")), {"hot": 2, None: 1, "b": 1},
                        block_chars=1000, cycle_turns=4).collect()
    assert Counter(r.doc_id for r in mixed) == Counter(r[0] for r in [*rows, *odd])
    turns = {r.turn: r.source for r in mixed}
    first = Counter(turns.get(t, "b") for t in range(120))  # the long text of b fills some turns alone
    assert abs(first["hot"] - 60) <= 1 and abs(first[None] - 30) <= 1
    blocks = Counter((r.source, r.block) for r in mixed if r.source == "hot")
    assert max(blocks.values()) <= 11 and {r.turn for r in mixed if r.source == "hot" and r.block == 0} == {
        min(t for t, s in turns.items() if s == "hot")}


def test_default_weights_and_empty_table(make_documents):
    assert mix_sources(make_documents([(1, "a"), (2, "b", "z")])).count() == 2
    assert mix_sources(make_documents([])).count() == 0
