"""Similarity join of texts on five-word shingles with Bayesian pruning of candidates.

1. Every text gets 120 MinHash values.  Texts that agree in all five values of
   one of 24 bands share a bucket; a pair of similarity 0.8 misses all buckets
   with a probability below 0.0001.
2. The texts of a bucket are compared with one another, except those that
   earlier comparisons of the task already connect.  MinHash values are compared
   eight at a time; given m equal ones among n, the probability that the
   similarity reaches the threshold follows from a uniform prior, and a pair
   below the tolerance is dropped.
3. What is left connects texts into groups.  Within a group all pairs go
   through the same test, and those that pass are verified exactly on their
   shingles.  Large buckets and groups are split: each meeting of two parts is
   a task.

Equal texts are compared once.  Pairs never leave a task: it returns how many
links each text has, and one linked text that leads to the smallest one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hisab.llm.graphs import connected_components, written
from hisab.llm.shingles import scramble, shingle_hashes
from hisab.session import ship_to_workers
from hisab.sources.tables import read_table

THRESHOLD = 0.8
BANDS, BAND_ROWS = 24, 5
HASHES = BANDS * BAND_ROWS
AT_ONCE = 8
TOLERANCE = 1e-6  # for each of 15 steps; what is left is verified exactly
PART_ROWS = 512
BUCKET_ROWS = 4_096  # a bucket's part holds codes only, no texts

_FACTORS = np.random.default_rng(7).integers(1 << 63, size=HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest of each random function's values over the shingles."""
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1024):
        np.minimum(least, np.multiply.outer(_FACTORS, shingles[at:at + 1024]).min(axis=1), out=least)
    return scramble(least)


@lru_cache(maxsize=16)
def least_matches(threshold: float) -> tuple[int, ...]:
    """For n = 8, 16, ... compared values, the fewest equal ones that keep a pair.

    With a uniform prior, P(similarity >= t | m of n equal) = P(Binomial(n + 1, t) <= m).
    """
    def tail(m: int, n: int) -> float:
        return sum(comb(n + 1, i) * threshold ** i * (1 - threshold) ** (n + 1 - i) for i in range(m + 1))

    return tuple(next(m for m in range(n + 1) if tail(m, n) >= TOLERANCE) for n in range(AT_ONCE, HASHES + 1, AT_ONCE))


def likely(codes: np.ndarray, one: np.ndarray, other: np.ndarray, threshold: float) -> np.ndarray:
    """Places of the pairs (one[i], other[i]) that no step drops."""
    left, equal = np.arange(len(one)), np.zeros(len(one), dtype=np.int16)
    for step, least in enumerate(least_matches(threshold)):
        part = slice(step * AT_ONCE, (step + 1) * AT_ONCE)
        equal = equal + (codes[one[left], part] == codes[other[left], part]).sum(axis=1)
        left, equal = left[keep := equal >= least], equal[keep]
    return left


def signed_texts(documents: DataFrame) -> DataFrame:
    """One row per different text: ``key``, its first ``doc_id``, ``copies``, MinHash ``codes`` and ``bands``."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, doc_id, text in zip(batch["key"], batch["doc_id"], batch["text"], strict=True):
                shingles = shingle_hashes(text)
                least = minhashes(shingles)
                bands = scramble((least.reshape(BANDS, BAND_ROWS) * _FACTORS[:BAND_ROWS]).sum(axis=1, dtype=np.uint64)
                                 + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                rows.append((key, doc_id, (least & np.uint64(255)).astype(np.uint8).tobytes(), bands if len(shingles) else bands[:0]))
            yield pd.DataFrame(rows, columns=["key", "doc_id", "codes", "bands"])

    signed = written(documents.mapInPandas(sign, "key long, doc_id long, codes binary, bands array<long>"), "ngram-join")
    first = signed.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    return signed.join(first, ["key", "doc_id"]).dropDuplicates(["key"])


def connect_part(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Pairs that connect all texts of one task which share a bucket (``root``) and may reach the threshold."""
    rows = rows.sort_values(["root", "key"], ignore_index=True)
    bucket, side = rows["root"].to_numpy(), rows["side"].to_numpy()
    keys, text = np.unique(rows["key"], return_inverse=True)
    codes = np.frombuffer(b"".join(rows["codes"]), dtype=np.uint8).reshape(len(rows), HASHES)
    group, pairs, two_parts = np.arange(len(keys)), [], rows["low"][0] != rows["high"][0]
    one = np.arange(len(rows))
    for ahead in range(1, len(rows)):
        one = one[one + ahead < len(rows)]
        one = one[bucket[one] == bucket[one + ahead]]
        if not len(one):
            break
        apart = group[text[one]] != group[text[one + ahead]]
        new = one[apart & (side[one] != side[one + ahead])] if two_parts else one[apart]
        new = new[likely(codes, new, new + ahead, threshold)]
        for a, b in zip(text[new], text[new + ahead], strict=True):
            if group[a] != group[b]:
                group[group == group[b]] = group[a]
                pairs.append((keys[a], keys[b]))
    return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")


def candidate_links(texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs that connect all texts which share a bucket and may reach the threshold."""
    members = texts.select("key", F.explode("bands").alias("root"))
    # Near copies share many buckets; one of those with the same members is enough.
    buckets = (members.groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("low"), F.max("key").alias("high"),
                                           F.bit_xor(F.xxhash64("key")).alias("mark"))
               .filter("n > 1").groupBy("n", "low", "high", "mark").agg(F.min("root").alias("root")).select("root"))
    shared = written(members.join(buckets, "root").select("key", "root"), "ngram-join")
    return (parts_of(shared, BUCKET_ROWS).join(texts.select("key", "codes"), "key").groupBy("group", "low", "high")
            .applyInPandas(lambda part: connect_part(part, threshold), "a long, b long"))


def link_part(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links among the rows of one task: per text how many texts and documents, and the smallest text it leads to."""
    rows = rows.drop_duplicates("key").sort_values("key", ignore_index=True)
    n, side = len(rows), rows["side"].to_numpy()
    shingles = [np.unique(shingle_hashes(t)) for t in rows["text"]]
    sizes = np.array([len(s) for s in shingles])
    names, numbers = np.unique(np.concatenate(shingles), return_inverse=True)
    each = np.split(numbers, np.cumsum(sizes)[:-1])
    codes = np.frombuffer(b"".join(rows["codes"]), dtype=np.uint8).reshape(n, HASHES)
    copies, marked = rows["copies"].to_numpy(), np.zeros(len(names), dtype=bool)
    links, documents, root = np.zeros(n, np.int64), np.zeros(n, np.int64), np.arange(n)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    two_parts = rows["low"][0] != rows["high"][0]  # one of them may be empty
    for i in range(n - 1):
        others = np.arange(i + 1, n)
        near = np.minimum(sizes[i], sizes[others]) >= threshold * np.maximum(sizes[i], sizes[others])
        others = others[near & (side[others] != side[i])] if two_parts else others[near]
        others = others[likely(codes, np.full(len(others), i), others, threshold)]
        if not len(others):
            continue
        marked[each[i]] = True
        common = np.array([marked[each[j]].sum() for j in others])
        marked[each[i]] = False
        others = others[common >= threshold * (sizes[i] + sizes[others] - common) - 1e-9]
        links[i] += len(others)
        documents[i] += copies[others].sum()
        links[others] += 1
        documents[others] += copies[i]
        for j in others:
            a, b = sorted((top(i), top(j)))
            root[b] = a
    keys = rows["key"].to_numpy()
    return pd.DataFrame({"key": keys, "root": keys[[top(i) for i in range(n)]], "links": links, "documents": documents})


def parts_of(groups: DataFrame, part_rows: int) -> DataFrame:
    """Deal the texts of each group (``key``, ``root``) into tasks, so that every two texts of a group meet once."""
    sizes = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / part_rows).alias("parts"))
    bins = F.lit(max(1, groups.count() // part_rows))
    own = F.pmod(F.xxhash64("key"), "parts")
    meeting: Column = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.col("root").alias("group"), F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), own.alias("side")))
    alone = F.array(F.struct(F.pmod(F.xxhash64("root"), bins).alias("group"), F.lit(-1).cast("long").alias("low"),
                             F.lit(-1).cast("long").alias("high"), F.lit(0).cast("long").alias("side")))
    return (groups.join(sizes, "root").select("key", "root", F.explode(F.when(F.col("parts") == 1, alone).otherwise(meeting)).alias("p"))
            .select("key", "root", "p.*"))


def link_similar(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``documents`` its class and its links.

    ``class_id`` is the smallest ``doc_id`` among the texts that links connect,
    ``n_links`` counts the other documents that are at least ``threshold``
    similar (copies of the text included), ``n_text_links`` the different texts.
    Similarity is the Jaccard similarity of the sets of five-word shingles; a
    shorter text is one shingle, and a text without words is like its copies
    only.  A null text counts as empty.  Repeated rows are documents of their
    own, and an empty table gives an empty result.
    """
    ship_to_workers(documents.sparkSession)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    texts = written(signed_texts(rows), "ngram-join")
    groups = written(connected_components(candidate_links(texts, threshold)).withColumnRenamed("node", "key"), "ngram-join")
    parts = parts_of(groups, PART_ROWS).drop("root").join(texts.drop("bands"), "key")
    met = (parts.join(rows.select("key", "doc_id", "text"), ["key", "doc_id"]).groupBy("group", "low", "high")
           .applyInPandas(lambda part: link_part(part, threshold), "key long, root long, links long, documents long"))
    met = written(met, "ngram-join")
    classes = connected_components(met.select(F.col("key").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "key")
    counts = met.groupBy("key").agg(F.sum("links").alias("links"), F.sum("documents").alias("others"))
    known = texts.select("key", "doc_id", "copies").join(classes, "key", "left").join(counts, "key", "left").withColumn(
        "root", F.coalesce("root", "key"))
    first = known.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    found = known.join(first, "root").select(
        "key", "class_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("links", F.lit(0)).alias("n_text_links"))
    return rows.select("doc_id", "key").join(found, "key").drop("key")


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document at a shingle similarity of 0.8 or more."""
    return link_similar(read_table(spark, folder, "documents"))
