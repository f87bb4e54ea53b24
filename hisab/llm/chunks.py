"""Fast exact tokenization: encode each distinct chunk of text once.

The tokenizers used here never form a token across the start of a run of
blanks that follows visible text, so a text is the concatenation of chunks
(blanks, then visible characters) that can be encoded on their own.  Words
repeat a lot, so a bounded cache of encoded chunks replaces most calls of
the tokenizer.  Texts with other white space than blanks and line feeds are
encoded whole, since those characters may join neighbouring blanks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache, partial

CHUNK = re.compile(r"[ \n]*[^ \n]+|[ \n]+$")
OTHER_SPACE = re.compile(r"[^\S \n]")
CACHED_CHUNKS = 1_000_000
LONG_CHUNK = 64


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer stored at ``path``, loaded once per Python worker and kept to one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_chunks(text: str) -> list[str]:
    """Parts of ``text`` that can be encoded on their own; joined, they give the text again."""
    return [text] if OTHER_SPACE.search(text) else CHUNK.findall(text)


class ChunkCache(dict):
    """``value(encoding)`` of chunks; it keeps the first ``CACHED_CHUNKS`` and encodes any other anew."""

    def __init__(self, path: str, value: Callable):
        super().__init__()
        self.encode = partial(load_tokenizer(path).encode, add_special_tokens=False)
        self.model = load_tokenizer(path).model
        self.value = value

    def __missing__(self, chunk: str):
        return self.keep(chunk, self.value(self.encode(chunk)))

    def keep(self, chunk: str, found):
        """``found``, stored for the next time while there is room."""
        if len(self) < CACHED_CHUNKS and len(chunk) < LONG_CHUNK:
            self[chunk] = found
        return found

    def values(self, chunks: list[str]) -> Iterable:
        """The value of every chunk, in order."""
        return map(self.__getitem__, chunks)


@lru_cache(maxsize=8)
def shared_cache(path: str, value: Callable) -> ChunkCache:
    """One cache per tokenizer and value function in each Python worker."""
    return ChunkCache(path, value)
