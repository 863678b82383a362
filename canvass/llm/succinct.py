"""A two-level n-gram trie in Elias-Fano code, searched many keys at a time."""

from __future__ import annotations

import os

import numpy as np

STEPS = 4096  # codes per power of ten of a probability


def nth_set_bit(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Position of the n-th set bit (from 0) in each 64-bit word."""
    words, n = words.copy(), n.astype(np.int64)
    at = np.zeros(len(words), np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        inside = np.bitwise_count(words & np.uint64(2**width - 1))
        beyond = n >= inside
        n -= np.where(beyond, inside, 0)
        words = np.where(beyond, words >> np.uint64(width), words)
        at += width * beyond
    return at


class Monotone:
    """A non-decreasing sequence. Each value has its low bits in a packed
    array; the high bits are gaps in a bit vector. ``arrays`` holds all."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        self.size, self.width = map(int, arrays["shape"])

    @classmethod
    def build(cls, values: np.ndarray) -> Monotone:
        size, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (top // max(size, 1)).bit_length() - 1)
        marks = np.zeros(-(-(size + (top >> width) + 1) // 64) * 64, np.uint8)
        marks[(values >> width) + np.arange(size)] = 1
        high = np.packbits(marks, bitorder="little").view(np.uint64)
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])
        bits = np.zeros((-(-size * width // 64) + 1) * 64, np.uint8)
        for b in range(width):
            bits[b:size * width:width] = values >> b & 1
        return cls({"shape": np.array([size, width]), "high": high, "ones": ones,
                    "low": np.packbits(bits, bitorder="little").view(np.uint64)})

    def _low(self, i: np.ndarray) -> np.ndarray:
        word, bit = np.divmod(i * self.width, 64)
        low, bit = self.arrays["low"], bit.astype(np.uint64)
        following = low[np.minimum(word + 1, len(low) - 1)] << (np.uint64(63) - bit) << np.uint64(1)
        return ((low[word] >> bit | following) & np.uint64(2**self.width - 1)).astype(np.int64)

    def get(self, i: np.ndarray) -> np.ndarray:
        """The values at positions ``i``."""
        ones = self.arrays["ones"]
        word = np.searchsorted(ones, i, side="right") - 1
        at = 64 * word + nth_set_bit(self.arrays["high"][word], i - ones[word])
        return (at - i << self.width) + self._low(i)

    def _before_gap(self, gap: np.ndarray) -> np.ndarray:
        """How many values have high bits of at most ``gap``."""
        zeros = 64 * np.arange(len(self.arrays["ones"])) - self.arrays["ones"]
        known = (gap >= 0) & (gap < zeros[-1])
        n = np.where(known, gap, 0)
        word = np.searchsorted(zeros, n, side="right") - 1
        at = 64 * word + nth_set_bit(~self.arrays["high"][word], n - zeros[word])
        return np.where(known, np.minimum(at - n, self.size), np.where(gap < 0, 0, self.size))

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Position of the first element that is not less than each value."""
        if not self.size:
            return np.zeros(len(values), np.int64)
        high, low = values >> self.width, values & (2**self.width - 1)
        start, stop = self._before_gap(high - 1), self._before_gap(high)
        while (open_ := start < stop).any():
            middle = (start + stop) // 2
            less = open_ & (self._low(np.minimum(middle, self.size - 1)) < low)
            start = np.where(less, middle + 1, start)
            stop = np.where(open_ & ~less, middle, stop)
        return start


class Trie:
    """Probabilities of words after a context.

    Level one has the contexts and, for each, a pointer to its successors in
    level two. There the words of a context count from the last value of the
    context before, so that the whole level is one monotone sequence.
    """

    def __init__(self, levels: dict[str, Monotone], codes: np.ndarray):
        self.levels, self.codes = levels, codes

    @classmethod
    def build(cls, contexts: np.ndarray, words: np.ndarray, probabilities: np.ndarray) -> Trie:
        """From parallel arrays in order of context, then word."""
        distinct, first = np.unique(contexts, return_index=True)
        pointers = np.append(first, len(words))
        spans = words[pointers[1:] - 1] + 1
        base = np.cumsum(spans) - spans
        values = words + np.repeat(base, np.diff(pointers))
        codes = np.ceil(-np.log10(probabilities) * STEPS) + 1
        return cls({"contexts": Monotone.build(distinct), "pointers": Monotone.build(pointers),
                    "successors": Monotone.build(values)},
                   np.minimum(codes, 2**16 - 1).astype(np.uint16))

    def mapped(self, folder: str) -> Trie:
        """Write all levels to files in ``folder`` and map these into memory."""
        def through_file(name: str, array: np.ndarray) -> np.ndarray:
            path = os.path.join(folder, f"{name}.npy")
            np.save(path, array)
            return np.load(path, mmap_mode="r" if array.size else None)

        return Trie({level: Monotone({name: through_file(f"{level}-{name}", array)
                                      for name, array in sequence.arrays.items()})
                     for level, sequence in self.levels.items()}, through_file("codes", self.codes))

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The code of each word after its context, 0 if it was never seen there."""
        out = np.zeros(len(words), np.uint16)
        known, pointers, successors = (self.levels[k] for k in ("contexts", "pointers", "successors"))
        if not known.size:
            return out
        at = np.minimum(known.successor(contexts), known.size - 1)
        rows = np.flatnonzero(known.get(at) == contexts)
        start, stop = pointers.get(at[rows]), pointers.get(at[rows] + 1)
        base = np.where(start > 0, successors.get(np.maximum(start - 1, 0)) + 1, 0)
        wanted = base + words[rows]
        found = successors.successor(wanted)
        inside = np.minimum(found, successors.size - 1)
        hit = (found < stop) & (successors.get(inside) == wanted)
        out[rows[hit]] = self.codes[inside[hit]]
        return out


def probability(codes: np.ndarray) -> np.ndarray:
    """Probabilities of codes, rounded down; 0 for code 0."""
    return np.where(codes > 0, 10.0 ** (-(codes.astype(float) - 1) / STEPS), 0.0)
