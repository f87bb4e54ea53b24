"""Exact search for the vectors with the highest inner products, by best-first search in M-trees.

An M-tree stores points in pages.  Every page has a centre and a covering
radius, and every entry its distance to the page's centre.  The search opens
the page that may hold the closest point first and stops when no open page can
beat the k-th result.  An entry whose stored distance differs from the query's
distance to the centre by more than the k-th distance is skipped without
computing its own distance (triangle inequality).

Inner products become distances by one more coordinate: a vector x gets
sqrt(M**2 - |x|**2), a query 0, and the squared distance is
|q|**2 + M**2 - 2 q.x.  Scores themselves are computed in whole numbers.

Vectors are dealt into blocks of bounded size, each with a tree of its own, and
every block of queries meets every block of vectors; the best of each meeting
are merged.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hisab.session import ship_to_workers
from hisab.sources.tables import read_table

PAGE_ENTRIES = 128
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 2_048
SCALE = 256


@dataclass
class Page:
    """``entries`` are point numbers in a leaf, pages elsewhere; ``away`` are their distances to ``centre``."""

    centre: np.ndarray
    radius: float
    entries: list | np.ndarray
    away: np.ndarray
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None


def distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(((points - to) ** 2).sum(axis=-1), 0.0))


def group(centres: np.ndarray, radii: np.ndarray, entries) -> list[Page]:
    """One level of pages over ``entries``, each with the routing point nearest to it."""
    routing = centres[np.linspace(0, len(centres) - 1, -(-2 * len(centres) // PAGE_ENTRIES)).astype(int)]
    squares = (routing ** 2).sum(axis=1)
    nearest = np.concatenate([(squares - 2 * part @ routing.T).argmin(axis=1) for part in np.array_split(centres, len(centres) // 4096 + 1)])
    pages, leaf = [], isinstance(entries, np.ndarray)
    for r in np.unique(nearest):
        members = np.flatnonzero(nearest == r)
        away = distances(centres[members], routing[r])
        members, away = members[order := np.argsort(away, kind="stable")], away[order]
        for at in range(0, len(members), PAGE_ENTRIES):  # equal points may overfill a page
            m, a = members[at:at + PAGE_ENTRIES], away[at:at + PAGE_ENTRIES]
            pages.append(Page(routing[r], float((a + radii[m]).max()), entries[m] if leaf else [entries[i] for i in m], a,
                              None if leaf else centres[m], None if leaf else radii[m]))
    return pages


class MetricTree:
    """An M-tree over whole-number vectors, searched by inner product."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        points = vectors.astype(float)
        squares = (points ** 2).sum(axis=1)
        self.most = float(squares.max())
        points = np.column_stack((points, np.sqrt(self.most - squares)))
        pages = group(points, np.zeros(len(points)), np.arange(len(points)))
        while len(pages) > PAGE_ENTRIES:
            pages = group(np.stack([p.centre for p in pages]), np.array([p.radius for p in pages]), pages)
        self.roots = pages

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, id) but for the query's own id; of equal scores, the smaller ids."""
        q = np.append(query.astype(float), 0.0)
        reach = q @ q + self.most
        slack = 1e-6 * (1 + np.sqrt(reach))
        best: list[tuple[int, int]] = []  # (score, -id), the worst first
        limit, order, open_pages = np.inf, count(), []
        for page in self.roots:
            d = float(distances(page.centre, q))
            heapq.heappush(open_pages, (d - page.radius, next(order), d, page))
        while open_pages:
            bound, _, d, page = heapq.heappop(open_pages)
            if bound > limit:
                break
            if page.centres is None:
                rows = page.entries[np.abs(page.away - d) <= limit]
                scores = self.vectors[rows] @ query
                if len(best) == k:
                    rows, scores = rows[keep := scores >= best[0][0]], scores[keep]
                for score, found in zip(scores.tolist(), self.ids[rows].tolist(), strict=True):
                    if found != query_id and (len(best) < k or (score, -found) > best[0]):
                        (heapq.heappush if len(best) < k else heapq.heapreplace)(best, (score, -found))
                if len(best) == k:
                    limit = np.sqrt(max(reach - 2 * best[0][0], 0.0)) + slack
            else:
                near = np.flatnonzero(np.abs(page.away - d) - page.radii <= limit)
                for i, away in zip(near, distances(page.centres[near], q), strict=True):
                    if away - page.radii[i] <= limit:
                        heapq.heappush(open_pages, (away - page.radii[i], next(order), float(away), page.entries[i]))
        return [(score, -found) for score, found in sorted(best, reverse=True)]


def search_block(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    rows = []
    if len(vectors) and len(queries):
        tree = MetricTree(vectors["vec_id"].to_numpy(), np.stack(vectors["v"]))
        rows = [(q, found, score) for q, v in zip(queries["vec_id"], queries["v"], strict=True)
                for score, found in tree.search(q, np.asarray(v), k)]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner products for each row of ``queries``.

    Both need ``vec_id`` and ``v``, an array of whole numbers; other columns
    are ignored.  Only vectors of the query's length compete, and never the row
    with the query's own id.  Of equal scores the smaller ``vec_id`` comes
    first; with fewer than ``k`` candidates all are returned; a null vector
    takes no part, and empty tables give an empty result.  A query id is
    searched once, however many rows have it.
    """
    ship_to_workers(vectors.sparkSession)
    queries = queries.groupBy("vec_id").agg(F.min("v").alias("v"))
    blocks, query_blocks = (max(1, -(-df.count() // size)) for df, size in ((vectors, BLOCK_VECTORS), (queries, BLOCK_QUERIES)))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.filter("v is not null").select(
            "vec_id", "v", F.size("v").alias("n"), F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))).alias(other))

    met = (dealt(vectors, "block", blocks, "queries", query_blocks).groupBy("n", "block", "queries")
           .cogroup(dealt(queries, "queries", query_blocks, "block", blocks).groupBy("n", "block", "queries"))
           .applyInPandas(lambda v, q: search_block(v, q, k), "query_id long, vec_id long, score long"))
    ranked = met.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, folder: str, every: int = 50, k: int = 5) -> DataFrame:
    """For each row whose id is divisible by ``every``, the ``k`` other embeddings with the highest inner products.

    Components are compared as ``floor(256 * x)``; vectors that are null or
    hold a null or a non-finite component take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, folder, "embeddings").filter(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("v"))
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % every == 0), k)
