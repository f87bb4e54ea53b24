"""Token counts and packing against the tokenizer library itself."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hisab.llm.packing import capacities, pack_documents, token_ids
from hisab.llm.token_counts import PrefixCounts, count_tokens, tokenizer_file

BYTES, WORDS = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("word_bpe_49k.json")
LIBRARY = {p: Tokenizer.from_file(p) for p in (BYTES, WORDS)}
ODD_TEXTS = ["", None, " ", "  \n ", "a  b\t\n c", "it's  we'll\n\nGO!!", "x  y  z", "Straße ÉTÉ é 日本語 🙂🙂",
             "<|endoftext|> and<|endoftext|>", "word " * 3000, "z" * 5000, "\x1c!\x1c a", "a " * 2047]
TEXT = st.lists(st.sampled_from([*"abé's \n\t.!1\u00a0ßA漢", "<|endoftext|>", "the"]), max_size=30).map("".join)


def expected(text, path):
    return LIBRARY[path].encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(TEXT)
def test_counts_and_ids_equal_the_library(text):
    assert PrefixCounts(text, BYTES).total == len(expected(text, BYTES))
    assert token_ids(text, WORDS).tolist() == [*expected(text, WORDS), 1]


MARKED = st.lists(st.sampled_from(["a", "B", "É", "\u0130", "\u0301", "'s", "'S", "ß", "1", "_", ".", "$$", " ", "\n", "漢", "<|endoftext|>"]),
                  max_size=12).map("".join)


@settings(max_examples=500, deadline=None)
@given(MARKED)
def test_words_and_marks_apart_keep_their_ids(text):
    assert token_ids(text, WORDS).tolist() == [*expected(text, WORDS), 1]


@settings(max_examples=60, deadline=None)
@given(TEXT, st.integers(0, 12))
def test_every_prefix_is_exact(text, budget):
    prefixes = PrefixCounts(text, BYTES)
    counts = [len(expected(text[:n], BYTES)) for n in range(len(text) + 1)]
    assert [prefixes.count(n) for n in range(len(text) + 1)] == counts
    assert prefixes.longest_prefix(budget) == max(n for n, c in enumerate(counts) if c <= budget)


@pytest.mark.parametrize("text", ["ab" * 4000, "a\tb " * 2000, "".join(map(str, range(3000))), "x" + "\t" * 3000 + "y", "é漢" * 2000])
def test_counting_stops_where_the_budget_is_spent(text):
    prefixes = PrefixCounts(text, BYTES)
    every = prefixes._inside(text)
    for budget in (0, 1, 50, prefixes.total - 1):
        assert prefixes.longest_prefix(budget) == max(n for n, c in enumerate(every) if c <= budget)
    assert len(prefixes._inside(text, 2)) < len(text) / 2


def test_sequences_follow_the_input(make_documents):
    documents = make_documents([(i, "word " * (1 + i * 37 % 400)) for i in range(2000)]).coalesce(1)
    rows = pack_documents(documents, WORDS, block_tokens=16 * 2048).select("doc_id", "sequence_id").collect()
    first = {}
    for r in rows:
        first.setdefault(r.sequence_id // 32, []).append(r.doc_id)
    middles = [np.mean(first[k]) for k in sorted(first)]
    assert middles == sorted(middles) and len(middles) > 4


def test_document_counts(make_documents):
    rows = count_tokens(make_documents(list(enumerate(ODD_TEXTS))), BYTES, limit=100).collect()
    for row in rows:
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.n_tokens == len(expected(text, BYTES)) and row.n_bytes == len(text.encode())
        assert row.over_limit == (row.n_tokens > 100)
    assert len(rows) == len(ODD_TEXTS)


def test_pieces_cover_each_document_and_fill_sequences(make_documents):
    rows = pack_documents(make_documents([*enumerate(ODD_TEXTS), (99, "again"), (98, "again")]).coalesce(2), WORDS).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, pieces in documents.items():
        ids = np.array([*expected("again" if doc_id > 90 else ODD_TEXTS[doc_id], WORDS), 1], dtype="<u4")
        at = 0
        for p in sorted(pieces, key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for pieces in sequences.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == 2048 or at & (at - 1) == 0
    assert len(documents) == len(ODD_TEXTS) + 2


@pytest.mark.parametrize("tokens", [0, 1, 2047, 2048, 5000])
def test_capacities_hold_all_tokens(tokens):
    assert capacities(tokens, 2048).sum() == tokens


def test_empty_table(make_documents):
    none = make_documents([])
    assert count_tokens(none, BYTES).count() == 0 and pack_documents(none, WORDS).count() == 0
