"""Exact token counts at every prefix of a text, by dynamic programming.

A prefix that ends with a chunk (see ``chunks``) has the count of the prefix
before that chunk plus the chunk's own tokens; these counts are stored for
the whole text.  Inside a chunk the count of each character prefix comes from
a second recurrence: a byte-pair encoding of a prefix is the encoding of a
shorter prefix plus one last token, and a last token is right exactly when it
stays apart from the token before it.  Truncation and budget questions are
then lookups; no text is encoded again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from hisab.llm.chunks import load_tokenizer, shared_cache, split_chunks
from hisab.session import ship_to_workers
from hisab.sources.tables import read_table

TOKEN_LIMIT = 1024


class LastTokens:
    """Counts at every prefix of one pre-token, written in the tokenizer's own alphabet."""

    def __init__(self, tokenizer):
        self.model = tokenizer.model
        self.vocabulary = set(tokenizer.get_vocab(with_added_tokens=False))
        self.longest = max(map(len, self.vocabulary))
        self.apart = lru_cache(maxsize=200_000)(self._apart)

    def _apart(self, before: str, last: str) -> bool:
        return [t.value for t in self.model.tokenize(before + last)] == [x for x in (before, last) if x]

    def counts(self, piece: str, budget: float = inf) -> list[int]:
        """counts[j]: tokens of ``piece[:j]``; it ends early where all longer prefixes need more than ``budget``."""
        counts, last, over = [0], [""], 0
        for end in range(1, len(piece) + 1):
            for start in range(max(0, end - self.longest), end):
                token = piece[start:end]
                if token in self.vocabulary and self.apart(last[start], token):
                    break
            counts.append(counts[start] + 1)
            last.append(token)
            over = over + 1 if counts[-1] > budget else 0
            if over == self.longest:  # a longer prefix adds a token to one of these
                break
        return counts


@lru_cache(maxsize=4)
def last_tokens(path: str) -> LastTokens:
    return LastTokens(load_tokenizer(path))


class PrefixCounts:
    """Token counts of the prefixes of one text."""

    def __init__(self, text: str, path: str):
        self.path = path
        self.chunks = split_chunks(text)
        sizes = np.fromiter(shared_cache(path, len).values(self.chunks), np.int64, len(self.chunks))
        self.tokens = np.concatenate(([0], np.cumsum(sizes)))

    @property
    def total(self) -> int:
        return int(self.tokens[-1])

    def _inside(self, chunk: str, budget: float = inf) -> list[int]:
        """Counts at every character prefix of one chunk, special tokens' strings taken as the tokenizer takes them.

        The list ends early where all longer prefixes need more than ``budget``.
        """
        tokenizer, counts = load_tokenizer(self.path), [0]
        special = "|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values())
        parts = re.split(f"({special})", chunk) if special else [chunk]
        for plain, token in zip(parts[::2], [*parts[1::2], ""], strict=True):
            before = counts[-1]
            found = self._plain(plain, budget - before)
            counts += [before + n for n in found[1:]]
            if len(found) <= len(plain):
                break
            if token:  # while it is incomplete, its characters are ordinary text
                cut = (tokenizer.encode(plain + token[:n], add_special_tokens=False) for n in range(1, len(token)))
                counts += [*(before + len(e) for e in cut), counts[-1] + 1]
        return counts

    def _plain(self, text: str, budget: float) -> list[int]:
        table, counts = last_tokens(self.path), [0]
        total, run, before_run = 0, "", 0
        for piece, (start, end) in load_tokenizer(self.path).pre_tokenizer.pre_tokenize_str(text):
            if (before_run if run else total) > budget:
                break
            source, row = text[start:end], table.counts(piece, budget - total)
            ends = np.cumsum([len(c.encode()) for c in source])
            inside = [total + row[n] for n in ends[ends < len(row)]]
            if run and source[0].isspace():  # white space that ends the prefix belongs to the white space before it
                inside[0] = before_run + table.counts(run + piece[:ends[0]])[-1]
            if source in ("'re", "'ve", "'ll"):  # cut short, the apostrophe stands alone
                inside[1] = total + 2
            counts += inside
            if len(row) <= len(piece):
                break
            run, before_run = (piece, total) if source.isspace() else ("", 0)
            total += row[-1]
        return counts

    def count(self, n_chars: int) -> int:
        """Tokens of the first ``n_chars`` characters."""
        ends = np.cumsum([0, *map(len, self.chunks)])
        at = int(np.searchsorted(ends, n_chars, side="right")) - 1
        if at >= len(self.chunks):
            return self.total
        return int(self.tokens[at]) + self._inside(self.chunks[at])[n_chars - int(ends[at])]

    def longest_prefix(self, budget: int) -> int:
        """Characters of the longest prefix with at most ``budget`` tokens."""
        at = int(np.searchsorted(self.tokens, budget, side="right")) - 1
        chars = sum(map(len, self.chunks[:at]))
        if at >= len(self.chunks):
            return chars
        inside = self._inside(self.chunks[at], budget - int(self.tokens[at]))
        return chars + max(j for j, n in enumerate(inside) if self.tokens[at] + n <= budget)


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per document its bytes, tokens, whether they exceed ``limit``, and the characters that fit in it.

    Needs ``doc_id`` and ``text``; other columns are ignored.  A null text
    counts as empty (0 tokens); repeated rows give repeated results; an empty
    table gives an empty result.  ``fitting_chars`` is the length of the
    longest prefix with at most ``limit`` tokens.
    """
    ship_to_workers(documents.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                text = text or ""
                prefixes = PrefixCounts(text, tokenizer_path)
                over = prefixes.total > limit
                fitting = prefixes.longest_prefix(limit) if over else len(text)
                rows.append((doc_id, len(text.encode()), prefixes.total, over, fitting))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    return documents.select("doc_id", "text").mapInPandas(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document for the byte-level vocabulary, with the 1,024-token limit."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
