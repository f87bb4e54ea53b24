"""Removal of passages that stand more than once in a corpus, by suffix order built column by column.

1. Each text gets anchors: of all 32-byte strings inside a 200-byte string, the
   one with the lowest hash.  Equal 200-byte strings have equal anchors, at the
   same place within them.
2. Around each anchor that occurs more than once, the text is cut out as far as
   a 200-byte string with that anchor can reach.  Of equal cuttings two are
   enough to find what repeats in all of them.  These cuttings are aligned at
   their anchors and dealt by the anchor's hash.  If an anchor has many
   different ones, such as a line that thousands of texts share, they are dealt
   by the 84 bytes before the anchor and again by the 84 bytes after it: a
   common 200-byte string holds one or the other.
3. A task orders the suffixes of all its cuttings at once.  It goes from the
   last column to the first and inserts one symbol per cutting each round: a
   stable sort of the symbols updates the order of the suffixes (the
   Burrows-Wheeler order of the collection), and minima over the old common
   prefixes give the new ones.  Columns lie in a temporary file and are read
   one at a time, so memory holds a few numbers for each cutting.  The result
   goes back to all places with an equal cutting.
4. A suffix that shares 200 bytes with a neighbour starts a repeated string.
   The bytes that such strings cover are removed from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from tempfile import TemporaryFile

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hisab.llm.graphs import written
from hisab.llm.shingles import BASE, UNDO, powers, scramble
from hisab.session import ship_to_workers
from hisab.sources.tables import read_table

PASSAGE_BYTES = 200
ANCHOR_BYTES = 32
REACH = PASSAGE_BYTES - ANCHOR_BYTES  # bytes of a passage before or after its anchor, at most
WIDTH = REACH + PASSAGE_BYTES
SIDE = REACH // 2  # a passage holds as much before its anchor, or as much after it
CUTTINGS_PER_TASK = 50_000
CUTTINGS_PER_ANCHOR = 1_000  # beyond that they are dealt by their sides
ROWS_AT_ONCE = 10_000
BEFORE_TEXT, AFTER_TEXT = 255, 254  # bytes that UTF-8 never uses
SEGMENT = 1 << 20

_COLUMNS = np.random.default_rng(23).integers(1 << 63, size=WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def anchors(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of a text's bytes."""
    places, hashes = [], []
    for start in range(0, max(1, len(raw) - PASSAGE_BYTES + 1), SEGMENT):
        part = raw[start:start + SEGMENT + PASSAGE_BYTES - 1]
        n = len(part) - ANCHOR_BYTES + 1
        if len(part) < PASSAGE_BYTES:
            break
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part + np.uint64(1)) * powers(BASE, len(part)), out=sums[1:])
        found = scramble((sums[ANCHOR_BYTES:] - sums[:n]) * powers(UNDO, n))
        least = found >> np.uint64(21) << np.uint64(21) | np.arange(n, dtype=np.uint64)
        reach, covered = REACH + 1, 1
        while covered < reach:  # minima over 1, 2, 4, ... neighbours
            step = min(covered, reach - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        own = (least & np.uint64((1 << 21) - 1)).astype(np.int64)
        own = own[np.append(True, own[1:] != own[:-1])]
        places.append(own + start)
        hashes.append(found[own])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(hashes)[first]


def cutting(raw: np.ndarray, place: int) -> bytes:
    """The bytes from ``REACH`` before an anchor to ``PASSAGE_BYTES`` after its start, filled up beyond the text."""
    before = max(0, REACH - place)
    inside = raw[max(0, place - REACH):place + PASSAGE_BYTES].tobytes()
    return (bytes([BEFORE_TEXT]) * before + inside).ljust(WIDTH, bytes([AFTER_TEXT]))


def cutting_hashes(raw: np.ndarray, places: np.ndarray) -> np.ndarray:
    """One hash for each place's cutting."""
    ends = np.full(REACH, BEFORE_TEXT, np.uint8), np.full(PASSAGE_BYTES, AFTER_TEXT, np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(np.concatenate((ends[0], raw, ends[1])), WIDTH)
    parts = [(windows[places[at:at + 4096]] * _COLUMNS).sum(axis=1, dtype=np.uint64) for at in range(0, len(places), 4096)]
    return scramble(np.concatenate([np.zeros(0, np.uint64), *parts]))


def sides(piece: bytes) -> list[int]:
    """Hashes of a cutting's anchor with the bytes before it and with those after it, where the text reaches so far."""
    before, after = piece[REACH - SIDE:REACH + ANCHOR_BYTES], piece[REACH:REACH + ANCHOR_BYTES + SIDE]
    whole = [x for x, filler in ((before, BEFORE_TEXT), (after, AFTER_TEXT)) if filler not in x]
    return [int.from_bytes(blake2b(x, digest_size=8).digest(), "little", signed=True) for x in whole]


class Columns:
    """Equally long strings, written in blocks to a temporary file and read back column by column."""

    def __init__(self):
        self.file, self.blocks, self.rows = TemporaryFile(), [], 0

    def add(self, strings: list[bytes]) -> None:
        block = np.frombuffer(b"".join(strings), dtype=np.uint8).reshape(len(strings), WIDTH)
        self.blocks.append((self.file.tell(), len(strings)))
        self.file.write(np.ascontiguousarray(block.T).tobytes())
        self.rows += len(strings)

    def column(self, i: int) -> np.ndarray:
        parts = []
        for at, n in self.blocks:
            self.file.seek(at + i * n)
            parts.append(np.frombuffer(self.file.read(n), dtype=np.uint8))
        return np.concatenate(parts)


def repeated_starts(columns: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Per string the first and the last column where a 200-byte string starts that another one has there too; -1 if none."""
    n = columns.rows
    first, last = np.full(n, -1, np.int16), np.full(n, -1, np.int16)
    order = np.arange(n)
    common = np.zeros(n + 1, np.int16)  # common[i]: bytes that suffixes i-1 and i share
    full = np.full(n, WIDTH, np.int16)
    for at in range(WIDTH - 1, -1, -1):
        symbols = columns.column(at)
        full[symbols == AFTER_TEXT] = at  # the text ends before this column
        ahead = symbols[order]
        moved = np.argsort(ahead, kind="stable")
        same = np.flatnonzero(ahead[moved[1:]] == ahead[moved[:-1]]) + 1
        new = np.zeros(n + 1, np.int16)
        if len(same):
            between = np.empty(2 * len(same), np.intp)
            between[::2], between[1::2] = moved[same - 1] + 1, moved[same] + 1
            new[same] = np.minimum.reduceat(common, between)[::2] + 1
        order, common = order[moved], new
        if at <= REACH:
            rows = order[np.maximum(common[:-1], common[1:]) >= PASSAGE_BYTES]
            rows = rows[(symbols[rows] != BEFORE_TEXT) & (at + PASSAGE_BYTES <= full[rows])]
            first[rows] = at
            last[rows] = np.where(last[rows] < 0, at, last[rows])
    return first, last


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``stop`` of byte spans that repeated 200-byte strings cover; spans may overlap."""
    packed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                raw = np.frombuffer(text.encode(), dtype=np.uint8)
                places, hashes = anchors(raw)
                found.append((places, hashes, cutting_hashes(raw, places)))
            if found:
                places, hashes, same = (np.concatenate(x) for x in zip(*found, strict=True))
                owners = np.repeat(batch["doc_id"].to_numpy(), [len(p) for p, *_ in found])
                yield pd.DataFrame({"anchor": hashes.view(np.int64), "same": same.view(np.int64), "doc_id": owners, "place": places})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack, names, rows = zstandard.ZstdDecompressor().decompress, ["key", "anchor", "same", "copy", "bytes"], []
        for batch in batches:
            for data, found in zip(batch["data"], batch["found"], strict=True):
                raw = np.frombuffer(unpack(data), dtype=np.uint8)
                for a in found:
                    piece = cutting(raw, a["place"])
                    for key in sides(piece) if a["many"] else [a["anchor"]]:
                        rows += [(key, a["anchor"], a["same"], copy, piece) for copy in range(a["copies"])]
                if len(rows) > ROWS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
        yield pd.DataFrame(rows, columns=names)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, rows, seen = Columns(), [], set()
        for batch in batches:
            names = list(zip(batch["anchor"], batch["same"], batch["copy"], strict=True))
            # Both sides of a cutting may come here; it must not meet itself.
            batch = batch[[not (name in seen or seen.add(name)) for name in names]]
            if len(batch):
                columns.add(batch["bytes"].tolist())
                rows.append(batch[["anchor", "same"]])
        if rows:
            first, last = repeated_starts(columns)
            yield pd.concat(rows, ignore_index=True).assign(first=first, last=last)[first >= 0]

    # What is joined by anchor is a written table each time: Spark splits a join's frequent key only if neither side is aggregated there.
    every = written(packed.mapInPandas(find, "anchor long, same long, doc_id long, place long"), "repeated-passages")
    repeated = written(every.groupBy("anchor").count().filter("count > 1").select("anchor"), "repeated-passages")
    places = written(every.join(repeated, "anchor"), "repeated-passages")
    kinds = written(places.groupBy("anchor", "same").agg(
        F.least(F.count(F.lit(1)), F.lit(2)).alias("copies"), F.min("doc_id").alias("doc_id"),
        F.min_by("place", "doc_id").alias("place")), "repeated-passages")
    frequent = written(kinds.groupBy("anchor").agg(F.sum("copies").alias("n")).filter(F.col("n") > CUTTINGS_PER_ANCHOR).select(
        "anchor", F.lit(True).alias("many")), "repeated-passages")
    chosen = written(kinds.join(frequent, "anchor", "left").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "same", "place", "copies", "many")).alias("found"), F.sum("copies").alias("n")), "repeated-passages")
    cuttings = compressed(packed).join(chosen, "doc_id").mapInPandas(
        cut, "key long, anchor long, same long, copy int, bytes binary")
    tasks = int(chosen.agg(F.sum("n")).first()[0] or 0) // CUTTINGS_PER_TASK + 1
    found = written(cuttings.repartition(max(tasks, 6), "key").mapInPandas(search, "anchor long, same long, first int, last int")
                    .groupBy("anchor", "same").agg(F.min("first").alias("first"), F.max("last").alias("last")), "repeated-passages")
    origin = F.col("place") - REACH
    return places.join(found, ["anchor", "same"]).select(
        "doc_id", (origin + F.col("first")).alias("start"), (origin + F.col("last") + PASSAGE_BYTES).alias("stop"))


def compressed(documents: DataFrame) -> DataFrame:
    """The rows with the UTF-8 bytes of ``text`` in ``data``, packed for the way through a shuffle; other columns are numbers."""
    ids = [c for c in documents.columns if c != "text"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            yield batch[ids].assign(data=[squeeze(t.encode()) for t in batch["text"]])

    return documents.mapInPandas(pack, ", ".join([*(f"{c} long" for c in ids), "data binary"]))


def kept_parts(raw: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple[list[bytes], int]:
    """The bytes outside all spans, and the number of separate runs that the spans form."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    opens = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    begins, ends = starts[opens], reach[np.append(opens[1:] - 1, len(starts) - 1)]
    edges = [0, *np.column_stack((begins, ends)).ravel().tolist(), len(raw)]
    return [raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)], len(opens)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per row: ``n_bytes``, ``n_removed``, ``n_spans``, and ``kept``, the remaining bytes.

    A byte is removed if a 200-byte string that covers it also starts anywhere
    else in the corpus, in the same text or another.  A null text counts as
    empty; repeated rows repeat each other's text, so that it is removed from
    both if it has 200 bytes; different texts may share an id; an empty table
    gives an empty result.
    """
    ship_to_workers(documents.sparkSession)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row_id", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(rows.select(F.col("row_id").alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("row_id")).agg(
        F.collect_list(F.struct("start", "stop")).alias("spans"))
    rows = compressed(rows).join(spans, "row_id", "left")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            found = []
            for doc_id, data, own in zip(batch["doc_id"], batch["data"], batch["spans"], strict=True):
                raw, parts, n = unpack(data), None, 0
                if own is not None and len(own):
                    limits = np.array([(s["start"], s["stop"]) for s in own])
                    parts, n = kept_parts(raw, limits[:, 0], limits[:, 1])
                kept = raw if parts is None else b"".join(parts)
                found.append((doc_id, len(raw), len(raw) - len(kept), n, kept))
            yield pd.DataFrame(found, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.mapInPandas(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages, with a digest of the remaining bytes."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
