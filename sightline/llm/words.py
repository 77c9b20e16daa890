"""Words of a text, as column expressions and as hashed arrays inside tasks.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. ``bytes.split()`` separates at exactly these,
and ``bytes.lower()`` changes only A to Z, so tasks work on UTF-8 bytes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_U = np.uint64


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), _U, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run, no words give none."""
    n = len(word_hashes)
    if n == 0:
        return word_hashes
    width = min(size, n)
    runs = np.full(n - width + 1, width, _U)
    for i in range(width):
        runs = mix(runs * _U(0x9E3779B97F4A7C15) + word_hashes[i : n - width + 1 + i])
    return np.unique(runs)
