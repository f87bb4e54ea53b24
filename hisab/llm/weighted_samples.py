"""Document fingerprints by consistent weighted sampling.

The weighted terms of a text are its five-word shingles with their counts.
For each of the fingerprint's samples a term has its own r and c, drawn from
Gamma(2, 1), and b, drawn from [0, 1).  With weight S it competes with

    t = floor(ln S / r + b),   a = c * exp(-r * (t - b + 1)),

and the sample is the pair (term, t) with the smallest a.  Two texts agree in
a sample with a probability equal to their generalised Jaccard similarity,
the sum of the smaller over the sum of the larger weights.

The draws stand in tables of 65,536 rows, and a term's hash names its row; terms
of one text that share a row win by the order of their hashes.  Most terms
occur once, so their a is stored too.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hisab.llm.shingles import scramble, shingle_hashes
from hisab.session import ship_to_workers

SAMPLES = 64
TABLE_ROWS = 1 << 16


@lru_cache(maxsize=1)
def draws() -> tuple[np.ndarray, ...]:
    """Tables of r, c, b, and of a for a term that occurs once; a column of each table per sample."""
    random, shape = np.random.default_rng(2010), (TABLE_ROWS, SAMPLES)
    r, c, b = random.gamma(2.0, size=shape), random.gamma(2.0, size=shape), random.random(shape)
    return r, c, b, (c * np.exp(-r * (1 - b))).astype("f4")


def weighted_samples(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The text's samples as 16-bit codes of (term, t)."""
    if not len(terms):
        return np.zeros(SAMPLES, dtype=">u2")
    r, c, b, once = draws()
    rows = (terms % np.uint64(TABLE_ROWS)).astype(np.intp)
    a, level = once[rows], np.zeros((1, SAMPLES))
    row = np.zeros(len(terms), dtype=np.intp)
    if len(heavy := np.flatnonzero(weights > 1)):
        at = rows[heavy]
        t = np.floor(np.log(weights[heavy, None]) / r[at] + b[at])
        a[heavy] = c[at] * np.exp(-r[at] * (t - b[at] + 1))
        level, row[heavy] = np.concatenate((level, t)), np.arange(1, len(heavy) + 1)
    lowest, samples = np.nonzero(a == a.min(axis=0))
    first = np.empty(SAMPLES, dtype=np.intp)
    first[samples[::-1]] = lowest[::-1]  # of equal ones, the first
    t = level[row[first], np.arange(SAMPLES)].astype(np.uint64)
    return (scramble(terms[first] + t) & np.uint64(0xFFFF)).astype(">u2")


@lru_cache(maxsize=1 << 14)  # copies, and texts that stand in several columns of a batch
def fingerprint_text(text: str | None) -> str:
    """Hexadecimal fingerprint, four digits for each sample; texts without words share one."""
    terms, counts = np.unique(shingle_hashes(text or ""), return_counts=True)
    return weighted_samples(terms, counts).tobytes().hex()


def fingerprints(texts: pd.Series) -> pd.Series:
    return texts.map(fingerprint_text, na_action=None)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal samples of two fingerprints, from 0 to 1; an estimate of their texts' similarity."""
    equal = F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda i: F.substr(
        one, i * 4 + 1, F.lit(4)) == F.substr(other, i * 4 + 1, F.lit(4)))
    return F.size(equal) / F.lit(float(SAMPLES))


def fingerprint_documents(documents: DataFrame, texts: dict[str, str] | None = None) -> DataFrame:
    """Add a fingerprint of each text column; ``texts`` maps text columns to new columns (text to fingerprint).

    Every row is kept, repeated ones too, with equal fingerprints for equal
    texts; a null text counts as empty.  A column that has a new column's name
    already is replaced.
    """
    ship_to_workers(documents.sparkSession)
    fingerprint = F.pandas_udf(fingerprints, "string")
    return documents.withColumns({new: fingerprint(old) for old, new in (texts or {"text": "fingerprint"}).items()})
