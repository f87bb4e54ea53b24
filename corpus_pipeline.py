"""The corpus pipeline: filter, de-duplicate, protect, mix and pack documents for training.

``run`` applies the stages in order.  Each works on all that the one before it
kept and is written as a table in the shared folder before the next starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hisab.llm.graphs import in_written_order, written
from hisab.llm.mixing import mix_sources
from hisab.llm.ngram_join import link_similar
from hisab.llm.packing import SEQUENCE_TOKENS, pack_documents
from hisab.llm.pseudonyms import pseudonymise, session_key
from hisab.llm.token_counts import tokenizer_file
from hisab.llm.toxicity import THRESHOLD, score_toxicity, train_on_labels
from hisab.sources.tables import read_table

MIXED_TOKENS = 128 * SEQUENCE_TOKENS  # packing moves documents no further, so that sources stay mixed


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = train_on_labels(docs, read_table(spark, sf_dir, "labels"))
    toxic = score_toxicity(docs, model).filter(F.col("score") >= THRESHOLD).select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of copies and near copies, the one with the smallest id."""
    copies = link_similar(docs).filter("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with pseudonyms for personal data, and the new text's length."""
    changed = pseudonymise(docs, session_key(spark))
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def in_mixed_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, ordered so that sources alternate by their target shares."""
    return mix_sources(docs).orderBy("turn", "place").select(docs.columns)


def in_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' places in training sequences, which follow the order of the table ``docs``."""
    return pack_documents(in_written_order(docs), tokenizer_file("word_bpe_49k.json"), block_tokens=MIXED_TOKENS)


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_near_copies),
    ("personal_data", without_personal_data),
    ("source_mixing", in_mixed_order),
    ("packing", in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
