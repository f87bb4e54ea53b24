"""Toxicity of texts by a support vector machine over a subsequence string kernel.

Two words are as similar as the character triples that they share, where a
triple may have gaps and counts less the wider it spreads; "idiot", "idi0ot"
and "id-iot" stay close.  A power of that similarity leaves little of what
any two words share by chance.  The kernel of two texts is its sum over all
pairs of their distinct words.

The machine is trained on labelled texts in the space that a few hundred
landmark words span (Nyström's method): a text is the sum of its words' kernels
with the landmarks.  Its decision is then a sum over words too, and a word
is decided once per task.  A logistic fit turns decisions into probabilities.
Letters that stand alone one after another ("i d i o t") are read as one word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import combinations
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hisab.session import ship_to_workers
from hisab.sources.tables import read_table

TRAINING_TEXTS = 20_000  # by default, at most so many labelled texts are learned from, each with all its words
LANDMARKS = 192
TELLING = 3.0  # standard deviations by which a word stands in toxic texts more often than by chance
DECAY = 0.7
POWER = 5
PENALTY = 10.0
SPREAD = 5
TABLE_BITS = 16
WINDOW = 24  # a longer word is read as overlapping parts of this length
THRESHOLD = 0.3
KNOWN_WORDS = 1_000_000
TEXT_CHARS_AT_ONCE = 2_000_000
WORDS_AT_ONCE = 512

MARKS = re.compile(r"[^\w\s]+|_+")
SINGLE_LETTERS = re.compile(r"(?<!\S)\w(?: \w){2,}(?!\S)")
GAPS = [(a, b, DECAY ** (b + 1)) for a, b in combinations(range(1, SPREAD + 1), 2)]


def words_of(text: str | None) -> set[str]:
    """Distinct lower-case words without marks; runs of single letters also count as one word."""
    plain = MARKS.sub("", (text or "").lower())
    return {*plain.split(), *(run.replace(" ", "") for run in SINGLE_LETTERS.findall(plain))}


def parts_of(word: str) -> list[str]:
    """A word between start and end marks, a long one in its distinct overlapping parts."""
    marked = f"^{word}$"
    return list(dict.fromkeys(marked[i:i + WINDOW] for i in range(0, max(1, len(marked) - WINDOW // 2), WINDOW // 2)))


def triples(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern the table places of all words' triples, which of them exist, and their weight."""
    width = max(map(len, words), default=0) + SPREAD
    letters = np.zeros((len(words), width), dtype=np.int64)
    for row, word in zip(letters, words, strict=True):
        row[:len(word)] = [*map(ord, word)]
    for a, b, weight in GAPS:
        last = letters[:, b:]
        code = (letters[:, :-b] * 1_000_003 + letters[:, a:width - b + a]) * 1_000_003 + last
        code ^= code >> 17
        yield (code * 0x2545F491 >> 9) & ((1 << TABLE_BITS) - 1), last > 0, weight


@dataclass(frozen=True)
class Landmarks:
    """Triple weights of the landmark words, one column each; ``rows`` names a triple's row, 0 if no landmark has it."""

    rows: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> Landmarks:
        full, squares = np.zeros((1 << TABLE_BITS, len(words)), dtype="f4"), np.zeros(len(words))
        for places, real, weight in triples(words):
            np.add.at(full, (places, np.arange(len(words))[:, None]), weight * real)
            squares += weight ** 2 * real.sum(axis=1)
        used = np.flatnonzero(full.any(axis=1))
        rows = np.zeros(1 << TABLE_BITS, dtype=np.int32)
        rows[used] = np.arange(1, len(used) + 1)
        table = np.concatenate((np.zeros((1, len(words)), "f4"), full[used])) / np.sqrt(np.maximum(squares, 1e-9))
        return cls(rows, table.astype("f4"))

    def kernels(self, words: list[str]) -> np.ndarray:
        """The kernel of each word with each landmark."""
        out = np.zeros((len(words), self.table.shape[1]), dtype="f4")
        for start in range(0, len(words), WORDS_AT_ONCE):
            own = words[start:start + WORDS_AT_ONCE]
            total, squares = np.zeros((len(own), self.table.shape[1]), dtype="f4"), np.zeros(len(own))
            for places, real, weight in triples(own):
                total += weight * self.table[np.where(real, self.rows[places], 0)].sum(axis=1)
                squares += weight ** 2 * real.sum(axis=1)
            out[start:start + len(own)] = (total / np.sqrt(np.maximum(squares, 1e-9))[:, None]) ** POWER
        return out


def sums_per_word(words: list[str], landmarks: Landmarks) -> np.ndarray:
    """Each word's kernels with the landmarks, summed over its parts."""
    parts = [parts_of(w) for w in words]
    flat = [p for own in parts for p in own]
    starts = np.cumsum([0, *map(len, parts)])[:-1]
    return np.add.reduceat(landmarks.kernels(flat), starts, axis=0) if flat else np.zeros((0, landmarks.table.shape[1]), "f4")


@dataclass(frozen=True)
class ToxicityModel:
    """A text's decision is the sum of its words' kernels times ``weights``; ``fit`` turns it into a probability."""

    landmarks: Landmarks
    weights: np.ndarray
    fit: tuple[float, float]

    def decide(self, texts: list[str | None], known: dict[str, float]) -> np.ndarray:
        """Decisions for texts; ``known`` keeps those for words between calls."""
        split = [words_of(t) for t in texts]
        if len(known) > KNOWN_WORDS:
            known.clear()
        new = sorted(set().union(*split).difference(known), key=len)  # words of one length share narrow arrays
        for start in range(0, len(new), 8 * WORDS_AT_ONCE):
            own = new[start:start + 8 * WORDS_AT_ONCE]
            known.update(zip(own, (sums_per_word(own, self.landmarks) @ self.weights).tolist(), strict=True))
        return np.array([sum(map(known.__getitem__, sorted(words))) for words in split])

    def probabilities(self, decisions: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.fit[0] + self.fit[1] * decisions, -30, 30)))


def text_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows in parts of about ``TEXT_CHARS_AT_ONCE`` characters."""
    for batch in batches:
        yield from (part for _, part in batch.groupby(batch["text"].str.len().fillna(0).cumsum() // TEXT_CHARS_AT_ONCE, sort=False))


def fit_machine(space: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton's method; the last weight is the offset."""
    x = np.column_stack((space, np.ones(len(space))))
    w = np.zeros(x.shape[1])
    for _ in range(20):
        inside = labels * (x @ w) < 1
        xs = x[inside] * weights[inside, None]
        new = np.linalg.solve(xs.T @ x[inside] + penalty * np.eye(len(w)), xs.T @ labels[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    x, w = np.column_stack((np.ones(len(x)), x)), np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (y - p) - penalty * w)
    return w


def telling_words(rows: DataFrame, n_toxic: int, n: int) -> list[str]:
    """Landmarks: the words that stand in toxic texts most beyond chance, and others picked by their hashes.

    Words are counted over the whole training texts; only the landmarks come to
    the driver.  There are none if no word is telling.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in text_batches(batches):
            every, bad = Counter(), Counter()
            for text, toxic in zip(part["text"], part["toxic"], strict=True):
                own = {p for word in words_of(text) for p in parts_of(word)}
                every.update(own)
                bad.update(own if toxic else ())
            yield pd.DataFrame({"word": every.keys(), "every": every.values(), "bad": [bad[w] for w in every]})

    counts = rows.mapInPandas(count, "word string, every long, bad long").groupBy("word").agg(
        F.sum("every").alias("every"), F.sum("bad").alias("bad")).persist()
    expected = F.col("every") * (n_toxic / n)
    beyond = (F.col("bad") - expected) / F.sqrt(expected + 0.5)
    try:
        telling = counts.where(beyond > TELLING).orderBy(F.desc(beyond), "word").limit(LANDMARKS // 2).collect()
        others = counts.orderBy(F.xxhash64("word"), "word").limit(LANDMARKS - len(telling)).collect() if telling else []
    finally:
        counts.unpersist()
    return list(dict.fromkeys(r.word for r in [*telling, *others]))


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit the model on rows of ``text`` and ``toxic`` (0 or 1); the caller bounds their number.

    Equal texts count once, as toxic if any label says so.  Rows without a
    label are left out.  Where nothing tells toxic texts from others (no labels,
    labels of one kind, no words), every text gets the share of toxic texts as
    its probability, and at most half of ``THRESHOLD``: no text is called toxic
    for what others are.
    """
    ship_to_workers(labelled.sparkSession)
    rows = (labelled.filter("toxic in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
            .groupBy(F.xxhash64("text").alias("hash")).agg(F.max("toxic").alias("toxic"), F.any_value("text").alias("text")))
    # Few bytes, much work: the size-based merging of partitions would leave one task.
    rows = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, "hash").persist()
    try:
        n_toxic, n = (int(v or 0) for v in rows.agg(F.sum("toxic"), F.count(F.lit(1))).first())
        words = telling_words(rows, n_toxic, n) if 0 < n_toxic < n else []
        rate = min((n_toxic + 0.5) / (n + 1), THRESHOLD / 2)
        landmarks = Landmarks.of(words)
        model = ToxicityModel(landmarks, np.zeros(len(words)), (float(np.log(rate / (1 - rate))), 0.0))
        if not words:
            return model

        def to_space(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in text_batches(batches):
                split = [words_of(t) for t in part["text"]]
                every = sorted(set().union(*split), key=lambda w: (len(w), w))
                place, sums = {w: i for i, w in enumerate(every)}, sums_per_word(every, landmarks)
                texts = [sums[sorted(map(place.__getitem__, words))].sum(axis=0) for words in split]
                yield pd.DataFrame({"toxic": part["toxic"], "space": [x.astype("f4").tobytes() for x in texts]})

        seen = rows.mapInPandas(to_space, "toxic int, space binary").toPandas()
        toxic = seen["toxic"].to_numpy(float)
        texts = np.stack([np.frombuffer(x, "f4") for x in seen["space"]]).astype(float)
        values, vectors = np.linalg.eigh(landmarks.kernels(words).astype(float))
        root = vectors / np.sqrt(np.maximum(values, 1e-3))
        w = fit_machine(texts @ root, np.where(toxic > 0, 1.0, -1.0), np.where(toxic > 0, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())))
        weights = root @ w[:-1]
        start, slope = fit_logistic((texts @ weights + w[-1])[:, None], toxic)
        return replace(model, weights=weights, fit=(float(start + slope * w[-1]), float(slope)))
    finally:
        rows.unpersist()


@lru_cache(maxsize=1)
def known_words(name: str) -> dict[str, float]:
    """Decisions for words that all tasks of one scoring share within a Python worker."""
    return {}


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; a null text counts as empty, repeated rows are scored each."""
    ship_to_workers(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)  # its size is fixed by LANDMARKS and WINDOW

    name = uuid4().hex

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = known_words(name)
        for part in text_batches(batches):
            decisions = shared.value.decide(part["text"].tolist(), known)
            yield pd.DataFrame({"doc_id": part["doc_id"], "score": shared.value.probabilities(decisions)})

    return documents.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train_on_labels(documents: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> ToxicityModel:
    """The model for a corpus from the labels outside the held-out quarter.

    At most ``most`` of them are used, those whose ids have the lowest hashes.
    They are picked on the labels alone, so that no other text is moved.
    """
    usable = labels.filter(~held_out(F.col("doc_id"))).select("doc_id", "toxic", F.xxhash64("doc_id").alias("hash"))
    share = min(1.0, 1.2 * most / max(1, usable.count()))  # the rest would be sorted for nothing
    near = usable.filter(F.col("hash") <= int(-2 ** 63 + share * (2 ** 64 - 2 ** 12)))
    marked = near.orderBy("hash", "doc_id", "toxic").limit(most).select("doc_id", "toxic")
    return train(documents.select("doc_id", "text").join(F.broadcast(marked), "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision of every document."""
    documents = read_table(spark, folder, "documents")
    model = train_on_labels(documents, read_table(spark, folder, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
