"""The corpus pipeline over a small folder of made-up documents."""

from pyspark.sql import functions as F

import corpus_pipeline
from hisab.llm.graphs import written


def test_stages_keep_clean_documents(spark, make_documents, scratch):
    clean = [(i, f"{' '.join(f'{w}{i}' for w in 'alpha beta gamma delta mail at host'.split() * 6)} user{i}@example.com", "ab"[i % 2]) for i in range(60)]
    toxic = [(100 + i, f"you grumplix snorvak bludgit number {i} grumplix" + f" t{i}" * 5) for i in range(30)]
    copies = [(200, clean[3][1]), (201, clean[3][1] + " more")]
    make_documents([*clean, *toxic, *copies]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(d[0], 1, int(d[0] >= 100)) for d in [*clean, *toxic]], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, scratch)
        assert after.columns == docs.columns, name
        docs = after
    assert {r.doc_id for r in docs.collect()} == {d[0] for d in clean}
    assert docs.filter(F.col("text").contains("@example.com")).count() == 0
    assert corpus_pipeline.run(spark, scratch).select("doc_id").distinct().count() == 60


def test_nothing_is_toxic_without_labels(spark, make_documents, scratch):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = make_documents([(i, f"clean text number {i}") for i in range(5)])
    assert corpus_pipeline.without_toxic(spark, docs, scratch).count() == 5


def test_packing_reads_documents_in_mixed_order(spark, make_documents, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "pack_documents", lambda docs, tokenizer, block_tokens: docs)
    # Later files are larger, and a plain read starts with the largest.
    docs = make_documents([(i, " ".join(f"w{i * j}" for j in range(i * 20))) for i in range(40)])
    table = written(docs.repartitionByRange(8, "doc_id").sortWithinPartitions("doc_id"), "mixed")
    assert [r.doc_id for r in table.collect()] != [*range(40)]
    assert [r.doc_id for r in corpus_pipeline.in_sequences(spark, table, "").collect()] == [*range(40)]
