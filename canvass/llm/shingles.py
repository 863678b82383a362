"""Turn texts into sets of hashed word n-grams."""

from __future__ import annotations

import numpy as np
import pandas as pd

from canvass.llm.arrow import numbered

MIX = np.uint64(0xD6E8FEB86659FD93)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, lower-cased, and the number of words in each text."""
    words = [t.lower().split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes, distinct = numbered([w for ws in words for w in ws])
    if not distinct:
        return np.zeros(0, np.uint64), sizes
    return pd.util.hash_array(np.array(distinct, dtype=object), categorize=False)[codes], sizes


def word_ngrams(texts: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams in order, and how many each text has.

    A text of fewer than ``n`` words has one n-gram, of all its words; one
    without words has none.
    """
    words, sizes = word_hashes(texts)
    starts = np.cumsum(sizes) - sizes
    grams = np.full(len(words), n, np.uint64)
    for k in range(n):
        # Beyond the end of a text nothing is added; such n-grams are not kept.
        following = np.zeros(len(words), np.uint64)
        following[:max(len(words) - k, 0)] = words[k:]
        grams = grams * MIX + following
        grams ^= grams >> np.uint64(29)
    counts = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    for i in np.flatnonzero((sizes > 0) & (sizes < n)):
        first, h = starts[i], sizes[i:i + 1].astype(np.uint64)
        for k in range(first, first + sizes[i]):
            h = h * MIX + words[k:k + 1]
            h ^= h >> np.uint64(29)
        grams[first] = h[0]
    inside = np.arange(len(words)) - np.repeat(starts, sizes) < np.repeat(counts, sizes)
    return grams[inside], counts
