"""Find stretches of text that repeat the same words over and over, and collapse them.

A run is a stretch of words with a period: words one period apart are equal.
The words of a text go through a suffix automaton, and its suffix links form
a tree. Each new word recolours the path from the root to its prefix with the
word's number, as in a link-cut tree. A recoloured segment says where its
longest string ended before. If it ended no further back than it is long, both
occurrences together are a square, and the same start and period for the next
words extend it to a run.

Only words that may lie in a run go through the automaton. In a run almost
every group of a few words recurs within one period, which is quick to look up
for all words at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from canvass.llm.arrow import numbered, slices, texts

MIN_LENGTH = 6
MIN_EXPONENT = 4
NARROWING = 10  # rounds of ruling out words before the automaton runs
MIX = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start:int,length:int,period:int>>"


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest length and suffix link of every state, and the state of every prefix."""
    steps: list[dict[int, int]] = [{}]
    lengths, links, prefixes = [0], [-1], []
    last = 0
    for word in words:
        state = len(steps)
        steps.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = state
            at = links[at]
        if at >= 0:
            target = steps[at][word]
            if lengths[target] == lengths[at] + 1:
                links[state] = target
            else:
                clone = len(steps)
                steps.append(steps[target].copy())
                lengths.append(lengths[at] + 1)
                links.append(links[target])
                links[target] = links[state] = clone
                while at >= 0 and steps[at].get(word) == target:
                    steps[at][word] = clone
                    at = links[at]
        prefixes.append(state)
        last = state
    return lengths, links, prefixes


class LastOccurrences:
    """Paths of a tree, coloured with the number of the word that came through last.

    Every coloured path is a splay tree ordered by depth. ``above`` of its top
    is the node that the path hangs from; ``seen`` of its top is its colour.
    """

    def __init__(self, parents: list[int]):
        self.above = list(parents)
        self.upper = [-1] * len(parents)
        self.lower = [-1] * len(parents)
        self.seen = [-1] * len(parents)

    def is_top(self, node: int) -> bool:
        parent = self.above[node]
        return parent < 0 or (self.upper[parent] != node and self.lower[parent] != node)

    def rotate(self, node: int) -> None:
        above, upper, lower = self.above, self.upper, self.lower
        parent = above[node]
        beyond = above[parent]
        if beyond >= 0 and upper[beyond] == parent:
            upper[beyond] = node
        elif beyond >= 0 and lower[beyond] == parent:
            lower[beyond] = node
        else:
            self.seen[node] = self.seen[parent]
        one, other = (upper, lower) if upper[parent] == node else (lower, upper)
        moved = one[parent] = other[node]
        if moved >= 0:
            above[moved] = parent
        other[node] = parent
        above[parent] = node
        above[node] = beyond

    def raise_to_top(self, node: int) -> None:
        while not self.is_top(node):
            parent = self.above[node]
            if not self.is_top(parent):
                beyond = self.above[parent]
                same_side = (self.upper[parent] == node) == (self.upper[beyond] == parent)
                self.rotate(parent if same_side else node)
            self.rotate(node)

    def recolour(self, leaf: int, number: int) -> list[tuple[int, int]]:
        """Give the path from the root to ``leaf`` one colour. Returns the old
        colour and the lowest node of each segment that it had."""
        segments = []
        below, node = -1, leaf
        while node >= 0:
            self.raise_to_top(node)
            segments.append((self.seen[node], node))
            cut = self.lower[node]
            if cut >= 0:
                self.seen[cut] = self.seen[node]
            self.lower[node] = below
            below, node = node, self.above[node]
        self.raise_to_top(leaf)
        self.seen[leaf] = number
        return segments


def runs_of(words: list[int], min_length: int = MIN_LENGTH,
            min_exponent: int = MIN_EXPONENT) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start and period.

    No neighbouring word extends a run. ``min_exponent``, the least number of
    periods in a run, is 3 or more.
    """
    lengths, links, prefixes = suffix_automaton(words)
    tree = LastOccurrences(links)
    ends: dict[tuple[int, int], int] = {}
    for end, leaf in enumerate(prefixes):
        for before, node in tree.recolour(leaf, end):
            period = end - before
            length = lengths[node] + period
            if before >= 0 and length >= min_length and length >= min_exponent * period:
                ends[end - length + 1, period] = end
    return [(start, end - start + 1, period) for (start, period), end in sorted(ends.items())]


def group_size(min_length: int, min_exponent: int) -> int:
    """The most words of which every run repeats a group after one period."""
    return min(max(min_length, min_exponent * period) - period for period in range(1, min_length + 1))


def stretches(codes: np.ndarray, sizes: np.ndarray, min_length: int,
              min_exponent: int) -> list[tuple[int, int]]:
    """Word ranges outside which no run can lie, for texts in a row.

    Marks words that end a group of words seen before in the same text. A run
    holds many marked words side by side, each with the group at most one
    period back, so the number of neighbours bounds the period. Marks with the
    group further back go. What remains begins up to a period before its mark.
    """
    size = group_size(min_length, min_exponent)
    begins = np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = begins.astype(np.uint64)
    for back in range(size):
        grams = (grams ^ (grams >> np.uint64(31))) * MIX
        grams[back:] += codes[:len(codes) - back].astype(np.uint64)
    order = np.argsort(grams, kind="stable")
    order = order[order - begins[order] >= size - 1]
    again = grams[order[1:]] == grams[order[:-1]]
    marks = order[1:][again]
    distance = marks - order[:-1][again]
    by_place = np.argsort(marks)
    marks, distance = marks[by_place], distance[by_place]
    for _ in range(NARROWING):
        block = np.cumsum(np.diff(marks, prepend=-2) != 1) - 1
        longest = (np.bincount(block) + size - 1) // (min_exponent - 1) if len(marks) else np.zeros(0, int)
        near = distance <= longest[block]
        if near.all():
            break
        marks, distance = marks[near], distance[near]
    found: list[tuple[int, int]] = []
    for first, last in zip(marks[np.diff(marks, prepend=-2) != 1], marks[np.diff(marks, append=-2) != 1]):
        period = (last - first + size) // (min_exponent - 1)
        start = max(first - period - size + 1, begins[first])
        while found and start < found[-1][1]:
            start = min(start, found.pop()[0])
        found.append((int(start), int(last) + 1))
    return found


def with_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """``docs`` with the columns ``runs`` and ``collapsed``, replacing any of these names.

    ``runs`` gives start, length and period of each run in words of ``text``,
    numbered from 0; words are separated by ASCII white space. ``collapsed``
    is the text with the first period of each run only, and single spaces
    between words. A null or empty text has no runs and collapses to ''.
    """
    def run(batches):
        for batch in slices(batches):
            split = [t.encode().split() for t in texts(batch)]
            sizes = np.fromiter(map(len, split), np.int64, len(split))
            ends = np.cumsum(sizes)
            codes, _ = numbered([w for words in split for w in words])
            runs: list[list[tuple[int, int, int]]] = [[] for _ in split]
            for start, end in stretches(codes, sizes, min_length, min_exponent):
                text = int(np.searchsorted(ends, start, "right"))
                first = start - int(ends[text] - sizes[text])
                runs[text] += [(first + at, length, period) for at, length, period
                               in runs_of(codes[start:end].tolist(), min_length, min_exponent)]
            for words, found in zip(split, runs):
                dropped: set[int] = set()
                for start, length, period in found:
                    dropped.update(range(start + period, start + length))
                if dropped:
                    words[:] = [w for i, w in enumerate(words) if i not in dropped]
            found = pa.array([[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in runs],
                             pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "length", "period")])))
            collapsed = pa.array([b" ".join(words).decode() for words in split], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found, collapsed],
                                             names=[*batch.schema.names, "runs", "collapsed"])

    kept = docs.drop("runs", "collapsed")
    return kept.mapInArrow(run, StructType([
        *kept.schema, StructField("runs", StructType.fromDDL(f"runs {RUNS}")[0].dataType),
        StructField("collapsed", StringType())]))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with most periods, and digests
    of all runs and of the collapsed text.

    Among runs with equally many periods the first counts, then the shortest
    period. Without a run ``start``, ``length``, ``period`` and
    ``exponent_milli`` (thousandths of a period) are null.
    """
    found = with_runs(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")))

    def longer(best: Column, run: Column) -> Column:
        more = run["length"].cast("bigint") * best["period"] > best["length"].cast("bigint") * run["period"]
        return F.when(more, run).otherwise(best)

    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    best = F.aggregate("runs", F.get("runs", F.lit(0)), longer)
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", *(F.col(f"best.{c}").cast("bigint").alias(c) for c in ("start", "length", "period")),
        F.expr("best.length * 1000L div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
