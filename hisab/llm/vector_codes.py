"""Compression of vectors to short codes, with codebooks fitted over metric trees of their parts.

A vector is cut into equal parts, and each part position has a codebook; a
part's code is the number of its nearest entry.  Codebooks are fitted by
rounds of assigning every part and moving each entry to its parts' mean.

The rounds visit balls, not parts.  The parts of a block of vectors stand in a
tree (Moore's anchors hierarchy): about sqrt(n) anchors take the points nearest
to them, each anchor's points are split further in the same way, and the
anchors are merged pairwise upwards.  A ball knows its points' sum and number.
On the way down it inherits its parent's candidate entries and drops those
that are too far for all its points; once a single one is left, the whole
ball goes to that entry by its sum and number.  Only leaves with several
candidates compare points.

Trees are built once and written in blocks.  A round reads them and returns one
sum per entry to the driver, whose codebooks never grow with the data.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hisab.llm.graphs import written
from hisab.session import ship_to_workers
from hisab.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
LARGEST = 1 << 28  # components beyond it count as this much, so that squared distances are exact
BLOCK_VECTORS = 4096
LEAF_POINTS = 24


def spread(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Distances of points, by broadcasting."""
    return np.sqrt(((points - to) ** 2).sum(axis=-1))


def nearest_anchors(points: np.ndarray, wanted: int) -> np.ndarray:
    """The number of each point's anchor, for up to ``wanted`` anchors.

    A new anchor is the point farthest from its own one.  Points closer to
    their anchor than half of the way between the two anchors cannot change.
    """
    anchors = np.empty((wanted, points.shape[1]))
    anchors[0] = points[0]
    owner, away = np.zeros(len(points), dtype=np.intp), spread(points, points[0])
    for new in range(1, wanted):
        far = int(away.argmax())
        if not away[far]:
            break
        anchors[new] = points[far]
        between = spread(anchors[:new], points[far])
        near = np.flatnonzero(2 * away >= between[owner])
        distance = spread(points[near], points[far])
        closer = distance < away[near]
        owner[near[closer]], away[near[closer]] = new, distance[closer]
    return owner


class BallTree:
    """Balls over whole-number points; a ball's points stand together in ``points``, in the order ``order``."""

    def __init__(self, points: np.ndarray):
        self.centres: list[np.ndarray] = []
        self.reach: list[float] = []
        self.inside: list[tuple[int, int]] = []  # a ball's two balls, or nothing in a leaf
        self.members: list[np.ndarray] = []
        exact = points.astype(float)
        root = self.grow(exact, np.arange(len(points)))
        spans, order, pending = np.zeros((len(self.members), 2), dtype=np.intp), [], [root]
        filled = 0
        while pending:  # a ball's leaves come one after another
            ball = pending.pop()
            spans[ball] = filled, filled + len(self.members[ball])
            if self.inside[ball]:
                pending += self.inside[ball]
            else:
                order.append(self.members[ball])
                filled += len(self.members[ball])
        self.order = np.concatenate(order)
        self.points = points[self.order]
        self.root, self.spans = root, spans
        running = np.concatenate((np.zeros((1, points.shape[1]), dtype=np.int64), np.cumsum(self.points, axis=0, dtype=np.int64)))
        self.sums = running[spans[:, 1]] - running[spans[:, 0]]
        self.children = np.array([pair or (-1, -1) for pair in self.inside])
        self.centres, self.reach = np.array(self.centres), np.array(self.reach)
        del self.inside, self.members

    def ball(self, points: np.ndarray, members: np.ndarray, inside: tuple[int, ...]) -> int:
        centre = points[members].mean(axis=0)
        self.centres.append(centre)
        self.reach.append(float(spread(points[members], centre).max()))
        self.inside.append(inside)
        self.members.append(members)
        return len(self.members) - 1

    def grow(self, points: np.ndarray, members: np.ndarray) -> int:
        """The ball of these points, built from the middle: anchors first, then what is below and above them."""
        own = points[members]
        if len(members) <= LEAF_POINTS or (own == own[0]).all():
            return self.ball(points, members, ())
        owner = nearest_anchors(own, int(np.ceil(np.sqrt(len(members)))))
        balls = [self.grow(points, members[owner == i]) for i in range(owner.max() + 1)]
        centres, reach = np.array([self.centres[b] for b in balls]), np.array([self.reach[b] for b in balls])
        joint = spread(centres[:, None], centres) + reach[:, None] + reach  # twice the radius of a ball around both
        np.fill_diagonal(joint, np.inf)
        for _ in range(len(balls) - 1):
            a, b = divmod(int(joint.argmin()), len(balls))
            balls[a] = self.ball(points, np.concatenate((self.members[balls[a]], self.members[balls[b]])), (balls[a], balls[b]))
            centres[a], reach[a] = self.centres[balls[a]], self.reach[balls[a]]
            joint[b], joint[:, b] = np.inf, np.inf
            open_pairs = np.isfinite(joint[a])
            joint[a, open_pairs] = joint[open_pairs, a] = (spread(centres, centres[a]) + reach + reach[a])[open_pairs]
        return balls[a]

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Balls that one entry owns with that entry, and the places of all other points with theirs.

        Of equally near entries the first one gets a point; a ball with such a
        point keeps both as candidates until the point itself is compared.
        """
        balls, candidates = np.array([self.root]), np.ones((1, len(entries)), dtype=bool)
        owned, owners, places, lists = [], [], [], []
        while len(balls):
            distance = np.where(candidates, spread(self.centres[balls][:, None], entries), np.inf)
            nearest, reach = distance.min(axis=1), self.reach[balls]
            candidates = distance <= (nearest + 2 * reach + 1e-6 + 1e-9 * nearest)[:, None]
            single, leaf = candidates.sum(axis=1) == 1, self.children[balls, 0] < 0
            owned.append(balls[single])
            owners.append(candidates[single].argmax(axis=1))
            for ball, own in zip(balls[leaf & ~single], candidates[leaf & ~single], strict=True):
                places.append(np.arange(*self.spans[ball]))
                lists.append(np.broadcast_to(own, (len(places[-1]), len(own))))
            deeper = ~leaf & ~single
            balls, candidates = self.children[balls[deeper]].ravel(), np.repeat(candidates[deeper], 2, axis=0)
        if not places:
            return np.concatenate(owned), np.concatenate(owners), np.zeros(0, np.intp), np.zeros(0, np.intp)
        at = np.concatenate(places)
        point, entry = np.nonzero(np.concatenate(lists))
        squared = ((self.points[at[point]] - entries[entry]) ** 2).sum(axis=1)
        starts = np.flatnonzero(np.diff(point, prepend=-1))
        least = np.flatnonzero(squared == np.minimum.reduceat(squared, starts)[point])
        first = least[np.flatnonzero(np.diff(point[least], prepend=-1))]
        return np.concatenate(owned), np.concatenate(owners), at, entry[first]

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """For each entry the sum of its points, and in the last column their number."""
        balls, owners, places, codes = self.assign(entries)
        total = np.zeros((len(entries), self.points.shape[1] + 1), dtype=np.int64)
        np.add.at(total, owners, np.column_stack((self.sums[balls], np.diff(self.spans[balls], axis=1))))
        np.add.at(total, codes, np.column_stack((self.points[places], np.ones_like(places))))
        return total

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's entry and squared distance, in the order in which the points were given."""
        balls, owners, places, own = self.assign(entries)
        code = np.empty(len(self.points), dtype=np.intp)
        for (start, end), owner in zip(self.spans[balls], owners, strict=True):
            code[start:end] = owner
        code[places] = own
        found, squared = np.empty_like(code), np.empty(len(code), dtype=np.int64)
        found[self.order], squared[self.order] = code, ((self.points - entries[code]) ** 2).sum(axis=1)
        return found, squared


def tree_blocks(vectors: DataFrame, parts: int) -> DataFrame:
    """Blocks of vectors: their ids and labels, and a tree for each part position."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(table: pa.Table) -> pa.RecordBatch:
            points = np.stack(table["v"].to_numpy())
            trees = [BallTree(part) for part in np.split(points, parts, axis=1)]
            ids, labels = (pa.ListArray.from_arrays([0, len(table)], table[c].combine_chunks()) for c in ("vec_id", "label"))
            return pa.RecordBatch.from_arrays([ids, labels, pa.array([pickle.dumps(trees)])], ["ids", "labels", "trees"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            while batch.num_rows:
                room = BLOCK_VECTORS - sum(b.num_rows for b in held)
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if sum(b.num_rows for b in held) == BLOCK_VECTORS:
                    yield block(pa.Table.from_batches(held))
                    held = []
        if held:
            yield block(pa.Table.from_batches(held))

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "v").mapInArrow(build, f"ids array<bigint>, labels array<{label}>, trees binary")


def refit(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round; an entry that no part is nearest to stays."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for packed in batch["trees"]:
                own = np.stack([tree.totals(book) for tree, book in zip(pickle.loads(packed), books, strict=True)])
                total = own if total is None else total + own
        if total is not None:
            yield pd.DataFrame({"slot": np.arange(total.size), "value": total.ravel()})

    found = blocks.select("trees").mapInPandas(add, "slot int, value long").groupBy("slot").agg(F.sum("value").alias("value")).toPandas()
    n, entries, width = books.shape
    total = np.zeros(n * entries * (width + 1), dtype=np.int64)
    total[found["slot"]] = found["value"]
    sums, counts = np.split(total.reshape(n, entries, width + 1), [width], axis=2)
    return np.where(counts > 0, sums // np.maximum(counts, 1), books)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array (part, entry, component).

    Needs ``vec_id``, ``label`` and ``v``, an array of whole numbers; other
    columns are ignored.  The result has ``vec_id``, ``label``, ``code`` (one
    number per part) and ``error``, the squared distance to what the code
    stands for.  The codebooks start as the vectors with the smallest ids; with
    fewer vectors they have fewer entries.  Repeated rows count each.  Vectors
    that are null, or whose length differs from the first one's, take no part;
    an empty table gives an empty result.
    """
    ship_to_workers(vectors.sparkSession)
    vectors = vectors.filter("v is not null")
    first = [r.v for r in vectors.orderBy("vec_id", "v").limit(entries).collect()]
    width = len(first[0]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    start = np.array([v for v in first if len(v) == width], dtype=np.int64).reshape(-1, parts, width // parts)
    books = np.clip(start, -LARGEST, LARGEST).transpose(1, 0, 2)
    bounded = F.transform("v", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x)).cast("long"))
    blocks = written(tree_blocks(vectors.filter(F.size("v") == width).withColumn("v", bounded), parts), "vector-trees")
    for _ in range(rounds if first else 0):
        books = refit(blocks, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, packed in zip(batch["ids"], batch["labels"], batch["trees"], strict=True):
                found = [tree.codes(book) for tree, book in zip(pickle.loads(packed.as_py()), books, strict=True)]
                codes = np.column_stack([code for code, _ in found]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([ids.values, labels.values, pa.array(list(codes)), pa.array(sum(e for _, e in found))],
                                                 ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return blocks.mapInArrow(encode, f"vec_id long, label {label}, code array<int>, error long"), books


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, each with its own error, its label's summed error and the codebooks' hash.

    Components are compared as ``floor(4096 * x)``; vectors that are null or
    hold a null or a non-finite component take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, folder, "embeddings").filter(finite).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("v"))
    codes, books = compress_vectors(vectors)
    codes = written(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.concat_ws("", F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))).alias("code"), "error", "label_error",
        F.sha2(F.lit(",".join(map(str, books.ravel()))), 256).alias("codebooks_sha256"))
