"""Word counting and n-gram hashing. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2^64 divided by the golden ratio, the standard odd multiplier for hash mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def has_min_words(text: Column, min_words: int) -> Column:
    """Check whether ``text`` has at least ``min_words`` words, without scanning past that many."""
    return text.rlike(rf"\A(?:[\x20\x09-\x0D]*+{WORD_PATTERN}+){{{min_words}}}+")


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word, stable across processes. Tokenize the text with ``bytes.split()``."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine word hashes into a 64-bit hash per n-gram. Fewer than ``ngram_size`` words give an empty array."""
    num_ngrams = max(0, len(word_hashes) - ngram_size + 1)
    ngram_hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(29)
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
    return ngram_hashes
