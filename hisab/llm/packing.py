"""Packing tokenized documents into training sequences of balanced cost.

The cost of a document in a sequence is estimated as linear work plus
attention that grows with the square of its length.  Documents are placed in
descending length, each into the sequence of lowest cost that still has room
for the whole document; one that fits nowhere is cut over the sequences with
the most room.  The sequences of a block hold exactly the block's tokens: full
ones, and for the rest some whose lengths are powers of two, which need no
padding.

Each task packs the documents that it reads in blocks of bounded size, so
nothing is shuffled and a frequent source or a long document changes nothing.
The sequences of a block are numbered by where their tokens stood in the input,
so that an input in mixed order gives a mixed order of sequences.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from hisab.llm.chunks import ChunkCache, load_tokenizer, split_chunks
from hisab.llm.token_counts import tokenizer_file
from hisab.session import ship_to_workers
from hisab.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
BLOCK_TOKENS = 2_000_000
LINEAR_COST = 1.0
ATTENTION_COST = 1.0 / 1024

LETTERS = re.compile(r"[^\W\d_]*")

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def ids_bytes(encoding) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    ids = encoding.ids
    return pack(f"<{len(ids)}I", *ids)


class WordIds(ChunkCache):
    """Ids of chunks for tokenizers that ignore blanks and case and part a word from the marks after it.

    A new chunk is put together from its word and its marks.  These recur more
    often than the whole chunk does, so fewer strings are encoded.
    """

    def __missing__(self, chunk: str) -> bytes:
        bare = chunk.strip(" \n")
        word = LETTERS.match(bare).group()
        marks = bare[len(word):]
        if not word.lower().isalpha() or not marks.isascii():  # an accent may join the letter before it or the marks
            return super().__missing__(chunk)
        plain = word.lower() if word.isascii() else word
        if plain != chunk:
            found = self[plain] + self[marks] if marks else self[plain]
        elif word.isascii():
            ids = [token.id for token in self.model.tokenize(word)]
            found = pack(f"<{len(ids)}I", *ids)
        else:
            return super().__missing__(chunk)
        return self.keep(chunk, found)


def parts_words(tokenizer) -> bool:
    """Whether the tokenizer is of the kind that ``WordIds`` needs."""
    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return ids("\n Word,") == [t.id for t in tokenizer.model.tokenize("word")] + ids(",") and ids(" wOrd's") == ids("word") + ids("'s")


@lru_cache(maxsize=4)
def id_cache(path: str) -> ChunkCache:
    """One cache of ids per tokenizer in each Python worker."""
    return (WordIds if parts_words(load_tokenizer(path)) else ChunkCache)(path, ids_bytes)


def token_ids(text: str, path: str, end_id: int = END_ID) -> np.ndarray:
    """Ids of the whole text, then ``end_id``."""
    parts = id_cache(path).values(split_chunks(text))
    return np.frombuffer(b"".join([*parts, np.uint32(end_id).astype("<u4").tobytes()]), dtype="<u4")


def capacities(tokens: int, size: int) -> np.ndarray:
    """Lengths of the sequences for a block: full ones, then powers of two for the rest."""
    rest = tokens % size
    return np.array([size] * (tokens // size) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1])


def place(lengths: list[int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents of up to ``size`` tokens each."""
    room = capacities(sum(lengths), size)
    used, cost, pieces = np.zeros_like(room), np.zeros(len(room)), []
    for doc in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        start, left = 0, lengths[doc]
        while left:
            fits = room >= left
            to = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            n = min(left, int(room[to]))
            pieces.append((doc, start, n, to, int(used[to])))
            cost[to] += LINEAR_COST * n + ATTENTION_COST * n * n
            used[to] += n
            room[to] -= n
            start, left = start + n, left - n
    return pieces


def in_input_order(pieces: list[tuple[int, int, int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """The pieces with their sequences numbered by the mean place of their tokens' documents."""
    if not pieces:
        return pieces
    doc, _, length, to, _ = np.array(pieces, dtype=np.int64).T
    mean = np.bincount(to, doc * length) / np.bincount(to, length)
    number = np.argsort(np.argsort(mean, kind="stable")).tolist()
    return [(d, s, n, number[t], at) for d, s, n, t, at in pieces]


def pack_documents(documents: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS,
                   block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per piece of a document: where it starts there, its length, its sequence and the offset in it.

    Needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty
    text is its end token alone; repeated rows are packed each; an empty table
    gives an empty result.  Documents move within a block of ``block_tokens``
    only: larger blocks balance better, smaller ones keep the input's order.
    """
    ship_to_workers(documents.sparkSession)

    def pack_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        following = TaskContext.get().partitionId() << 40  # sequence ids of a task are its own
        block, held = [], 0

        def flush() -> Iterator[pd.DataFrame]:
            nonlocal following
            placed = in_input_order(place([len(ids) for _, _, _, ids in block], size))
            rows = [(block[d][0], block[d][1] + s, n, zlib.crc32(block[d][3][s:s + n].tobytes()), block[d][2],
                     following + to, at) for d, s, n, to, at in placed]
            following += 1 + max((to for *_, to, _ in placed), default=-1)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = token_ids(text or "", tokenizer_path)
                for start in range(0, len(ids), size):
                    block.append((doc_id, start, len(ids), ids[start:start + size]))
                held += len(ids)
                if held >= block_tokens:
                    yield from flush()
                    block, held = [], 0
        yield from flush()

    return documents.select("doc_id", "text").mapInPandas(pack_rows, PIECES)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens of the lower-case word vocabulary."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
