"""Packing documents into few sequences, planned on counts of lengths instead of documents.

1. Documents are tokenized once; those longer than a sequence are cut into
   pieces.  Each task numbers its pieces of each length.
2. The driver sees one count per length (at most as many as a sequence has
   tokens) and plans by best fit, longest first: all pieces of a length go
   into the sequences with the least room that still take them.  Equal
   sequences are planned together, so the plan's size depends on the sequence
   length and not on the corpus.
3. A piece's rank among all pieces of its length (the pieces of earlier tasks,
   then its number within the task) names its planned slot.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hisab.llm.graphs import written
from hisab.llm.packing import token_ids
from hisab.llm.token_counts import tokenizer_file
from hisab.session import ship_to_workers
from hisab.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
RANK_BITS = 48  # a slot's key is its length, then the first rank that it serves

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"
SLOTS = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def plan_slots(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Slots for ``counts[length]`` pieces of each length, as rows (length, rank, sequence, each, offset).

    Of a length's pieces, those from ``rank`` on fill sequences from
    ``sequence`` on, ``each`` of them one after another from ``offset``.
    """
    slots, following = [], 0
    open_runs: dict[int, list[tuple[int, int]]] = {}  # by room: runs of sequences (first, number)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        runs = [(room, *run) for room in sorted(open_runs) if room >= length for run in open_runs.pop(room)]
        for room, first, n in [*runs, (size, following, left)]:  # at last new sequences, as many as it takes
            each = room // length
            full, rest = divmod(min(left, n * each), each)
            used = full + (rest > 0)
            if used:
                slots.append((length, rank, first, each, size - room))
            rank, left = rank + full * each + rest, left - full * each - rest
            if room == size:
                following, n = first + used, used
            for new_room, start, many in ((room - each * length, first, full), (room - rest * length, first + full, used - full),
                                          (room, first + used, n - used)):
                if many and new_room:
                    open_runs.setdefault(new_room, []).append((start, many))
    return np.array(sorted(slots), dtype=np.int64).reshape(-1, 5)


def token_pieces(documents: DataFrame, tokenizer_path: str, size: int, end_id: int) -> DataFrame:
    """Every document's pieces of up to ``size`` tokens; ``place`` counts a task's pieces of one length."""
    ship_to_workers(documents.sparkSession)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = token_ids(text or "", tokenizer_path, end_id)
                for piece, start in enumerate(range(0, len(ids), size)):
                    part = ids[start:start + size]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), task, seen[len(part)]))
                    seen[len(part)] += 1
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

    return documents.select("doc_id", "text").mapInPandas(cut, PIECES)


def pack_by_length(documents: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: its tokens' place in the document, its sequence and the offset there.

    Needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty
    text is its end token alone; repeated rows are packed each; an empty table
    gives an empty result.  Only documents of more than ``size`` tokens are cut.
    """
    pieces = written(token_pieces(documents, tokenizer_path, size, end_id), "token-pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    plan = plan_slots({r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}, size)
    keys, slots = plan[:, 0] << RANK_BITS | plan[:, 1], plan[:, 1:]
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("place"))

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            first, sequence, each, offset = slots[np.searchsorted(keys, length << RANK_BITS | rank, side="right") - 1].T
            ahead, within = np.divmod(rank - first, each)
            yield batch.drop(columns="rank").assign(sequence_id=sequence + ahead, offset=offset + within * length)

    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInPandas(take, SLOTS)


def planned_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed whole into sequences of at most 2,048 tokens of the lower-case word vocabulary."""
    return pack_by_length(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
