"""Encode texts as ids of a SentencePiece vocabulary, and decode them.

The vocabulary's scores are merge priorities: a text's segmentation is the one
that merging the best neighbours first would leave. Two neighbours belong to
it if merging their joined letters gives the same two pieces again. So the
Viterbi pass below allows a step only between such neighbours, which leaves
one best path to every position. Words take their steps together, in arrays. For
long texts without a boundary it keeps a short window of positions and commits
ids as soon as all paths in it go back to one boundary. The ids are those of
the SentencePiece library.
"""

from __future__ import annotations

import pickle
import re
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from canvass.llm.arrow import numbered, slices, texts
from canvass.llm.vocabulary import SPACE, Vocabulary, load_vocabulary
from canvass.session import table_path

SHORT = 64  # letters up to which units are encoded together
GROUP_LETTERS = 200_000  # letters of short units encoded at once
MEMO_PAIRS = 300_000
TAIL = 4  # last letters by which the longest possible piece is looked up
#: If no piece joins letters or digits with other characters, all paths meet
#: between these, and before spaces.
UNITS = re.compile(rf"{SPACE}*(?:[^\W_²]+|(?:[^\w{SPACE}]|[_²])+)|{SPACE}+")


def merge(letters: str, scores: dict[str, float], fewest: int = 1) -> list[str]:
    """Merge neighbours, best score first and leftmost among equals, down to ``fewest`` parts."""
    parts = list(letters)
    while len(parts) > fewest:
        found = [(-scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                 if a + b in scores]
        if not found:
            break
        at = min(found)[1]
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


class ShortUnits:
    """Finds the ids of many short units at once.

    Pieces, their beginnings and their letters are numbered, pieces first. The
    number after the last stands for any other letter.
    """

    def __init__(self, vocabulary: Vocabulary):
        halves = {p: merge(p, vocabulary.scores, 2) for p in vocabulary.ids}
        pieces = [p for p, parts in halves.items() if len(parts) <= 2]
        names = dict.fromkeys(chain(pieces, chain.from_iterable(map(accumulate, pieces)), *pieces))
        number = {name: i for i, name in enumerate(names)}
        self.pieces, self.other = len(pieces), len(number)
        self.start = self.other + 1
        self.steps = pd.Index(np.array(  # from a beginning and the next letter to the longer beginning
            [number.get(n[:-1], self.start) << 21 | ord(n[-1]) for n in number], np.int64))
        self.lengths = np.array([*map(len, number), 1])
        self.ids = np.array([vocabulary.ids[p] for p in pieces], np.int32)
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)
        # The last merge of each piece: its two parts, and when it comes. Letters come first.
        self.left = np.arange(self.start)
        self.right = np.arange(self.start)
        self.turn = np.full(self.start + 1, -1)
        self.turn[-1] = 2**40  # of parts that do not merge
        order = np.unique([-vocabulary.scores[p] for p in pieces], return_inverse=True)[1]
        joins = -1 - np.arange(self.pieces)
        for i, piece in enumerate(pieces):
            if len(piece) > 1:
                self.left[i], self.right[i] = (number[part] for part in halves[piece])
                self.turn[i] = order[i]
                joins[i] = self.left[i] << 32 | self.right[i]
        self.joins = pd.Index(joins)

    def neighbours(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether two pieces can stand side by side in a segmentation.

        Takes their merges back, latest first. They cannot if the parts that
        then meet would have merged before.
        """
        fit = np.ones(len(left), bool)
        rows, limit = np.arange(len(left)), np.full(len(left), 2**40)
        while len(rows):
            apart = 2 * self.turn[self.joins.get_indexer(left << 32 | right)] >= limit
            fit[rows[~apart]] = False
            a, b = self.turn[left], self.turn[right]
            limit = np.where(a > b, 2 * a, 2 * b + 1)  # among equals the left one merges first
            left, right = np.where(a > b, self.right[left], left), np.where(a > b, right, self.left[right])
            on = np.flatnonzero(apart & (limit >= 0))
            rows, left, right, limit = rows[on], left[on], right[on], limit[on]
        return fit

    def candidates(self, letters: np.ndarray, room: np.ndarray):
        """Every piece in the letters: where it starts, and its number. ``room``
        is the number of letters from each one to the end of its unit."""
        at = np.arange(len(letters))
        found = self.steps.get_indexer(self.start << 21 | letters)
        found[found < 0] = self.other
        yield at, found
        for length in range(1, self.lengths.max()):
            on = room[at] > length
            at, found = at[on], found[on]
            found = self.steps.get_indexer(found << 21 | letters[at + length])
            at, found = at[found >= 0], found[found >= 0]
            whole = found < self.pieces
            yield at[whole], found[whole]

    def encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the units in a row, and how many each unit has."""
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        letters = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32).astype(np.int64)
        ends = np.cumsum(sizes)
        room = np.repeat(ends, sizes) - np.arange(len(letters))
        column = np.repeat(sizes, sizes) - room
        at, found = map(np.concatenate, zip(*self.candidates(letters, room)))
        order = np.argsort(column[at].astype(np.uint8), kind="stable")
        at, found = at[order], found[order]
        last = np.zeros(len(letters), np.int64)  # the piece that ends with a letter on the best path
        for rows in np.split(np.arange(len(at)), np.cumsum(np.bincount(column[at]))[:-1]):
            start, piece = at[rows], found[rows]
            if column[start[0]]:
                fit = self.neighbours(last[start - 1], piece)
                start, piece = start[fit], piece[fit]
            last[start + self.lengths[piece] - 1] = piece
        path, back, first = np.zeros(len(letters), bool), ends - 1, ends - sizes
        while len(back):
            path[back] = True
            back = back - self.lengths[last[back]]
            back, first = back[back >= first], first[back >= first]
        chosen, letter = last[path], letters[path]
        spelled = chosen >= self.pieces  # a letter without a piece becomes its bytes
        width = np.where(spelled, 1 + (letter >= 0x80) + (letter >= 0x800) + (letter >= 0x10000), 1)
        ids = np.repeat(self.ids[np.where(spelled, 0, chosen)], width)
        text = letter[spelled].astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[np.repeat(spelled, width)] = self.byte_ids[np.frombuffer(text, np.uint8)]
        until = np.concatenate([[0], np.cumsum(width)])[np.cumsum(path)[ends - 1]]
        return ids, np.diff(until, prepend=0)


class Encoder:
    """Finds the ids of texts. Remembers pairs of pieces within fixed bounds."""

    def __init__(self, vocabulary: Vocabulary):
        self.ids, self.scores = vocabulary.ids, vocabulary.scores
        self.byte_ids = vocabulary.byte_ids
        self.longest = max(map(len, self.ids))
        self.reach: dict[str, int] = {}  # length of the longest piece with these last letters
        for piece in self.ids:
            if len(piece) >= TAIL:
                tail = piece[-TAIL:]
                self.reach[tail] = max(len(piece), self.reach.get(tail, 0))
        self.pairs: dict[tuple[str, str], bool] = {}
        self.short = ShortUnits(vocabulary)
        self.splits = all(map(UNITS.fullmatch, self.ids))

    def neighbours(self, left: str, right: str) -> bool:
        """Work out whether two pieces can stand side by side in a segmentation."""
        if len(self.pairs) >= MEMO_PAIRS:
            self.pairs.clear()
        known = self.pairs[left, right] = merge(left + right, self.scores) == [left, right]
        return known

    def pieces(self, text: str):
        """Yield the pieces of a text in order, committed window by window."""
        ids, pairs, reach = self.ids, self.pairs, self.reach
        last = {0: ""}  # position: the piece that ends there on the best path
        done = 0
        for end in range(1, len(text) + 1):
            most = reach.get(text[end - TAIL:end], TAIL - 1) if end >= TAIL else end
            for start in range(max(done, end - most), end):
                piece = text[start:end]
                if piece in ids or end - start == 1:
                    left = last[start]
                    known = pairs.get((left, piece)) if left else True
                    if self.neighbours(left, piece) if known is None else known:
                        last[end] = piece
                        break
            if end == len(text) or end - done >= 4 * self.longest:
                ends = {end} if end == len(text) else set(range(end - self.longest + 1, end + 1))
                while len(ends) > 1:
                    latest = max(ends)
                    ends.remove(latest)
                    ends.add(max(latest - len(last[latest]), done))
                (meeting,), path = ends, []
                at = meeting
                while at > done:
                    path.append(last[at])
                    at -= len(last[at])
                yield from reversed(path)
                if meeting > done:
                    last = {p: piece for p, piece in last.items() if p >= meeting}
                    done = meeting

    def encode_unit(self, unit: str) -> list[int]:
        """Ids of a text between boundaries. A letter without a piece becomes its bytes."""
        out: list[int] = []
        for piece in self.pieces(unit):
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out.extend(self.byte_ids[b] for b in piece.encode())
        return out

    def encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of units, and where those of each unit start and how many they are."""
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        order, ids, counts = [], [np.zeros(0, np.int32)], np.zeros(len(units), np.int64)
        short = np.flatnonzero(sizes <= SHORT)
        groups = np.cumsum(sizes[short]) // GROUP_LETTERS
        for rows in np.split(short, np.flatnonzero(np.diff(groups)) + 1) if len(short) else []:
            found, counts[rows] = self.short.encode([units[i] for i in rows])
            order.append(rows)
            ids.append(found)
        for row in np.flatnonzero(sizes > SHORT):
            ids.append(np.array(self.encode_unit(units[row]), np.int32))
            counts[row] = len(ids[-1])
            order.append([row])
        starts = np.zeros(len(units), np.int64)
        if order:
            rows = np.concatenate(order)
            starts[rows] = np.cumsum(counts[rows]) - counts[rows]
        return np.concatenate(ids), starts, counts

    def encode(self, batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each text has."""
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in batch]
        cut = [UNITS.findall(m) if self.splits else [m] * bool(m) for m in marked]
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        codes, units = numbered([u for us in cut for u in us])
        flat, starts, counts = self.encode_units(units)
        wanted = counts[codes]
        ends = np.cumsum(wanted)
        first = starts[codes] - (ends - wanted)
        ids = flat[np.repeat(first, wanted) + np.arange(wanted.sum())]
        until = np.concatenate([[0], ends])[np.cumsum(sizes)]
        return ids, np.diff(until, prepend=0)


@lru_cache(maxsize=1)
def encoder_of(pickled: bytes) -> Encoder:
    """The encoder of this process; later tasks go on with what it remembers."""
    return Encoder(pickle.loads(pickled))


class Decoder:
    """Turns ids back into texts."""

    def __init__(self, vocabulary: Vocabulary):
        self.bytes_of = {i: p.replace(SPACE, " ").encode() for p, i in vocabulary.ids.items()}
        self.bytes_of |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}

    def decode(self, ids: list[int]) -> str:
        """The text of ids; ids that stand for no text, such as controls, are left out."""
        joined = b"".join([self.bytes_of.get(i, b"") for i in ids])
        return joined.decode("utf-8", "replace").removeprefix(" ")


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``docs`` with the column ``ids`` (array of int) for ``text``.

    A column named ``ids`` is replaced. A null text has null ids, an empty
    one none. For vocabularies that do not normalise letters.
    """
    vocabulary = pickle.dumps(load_vocabulary(model_file))

    def run(batches):
        encoder = encoder_of(vocabulary)
        for batch in slices(batches):
            ids, counts = encoder.encode(texts(batch))
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            found = pa.ListArray.from_arrays(
                pa.array(offsets), pa.array(ids), mask=batch.column("text").is_null())
            yield pa.RecordBatch.from_arrays([*batch.columns, found],
                                             names=[*batch.schema.names, "ids"])

    kept = docs.drop("ids")
    return kept.mapInArrow(run, StructType([*kept.schema, StructField("ids", ArrayType(IntegerType()))]))


def decode_documents(encoded: DataFrame, model_file: str | None = None,
                     into: str = "text") -> DataFrame:
    """``encoded`` with the text of ``ids`` in the column ``into``.

    Gives back every text exactly, but for the letter U+2581, with which the
    vocabulary writes spaces: it becomes a space.
    """
    vocabulary = load_vocabulary(model_file)
    kept = encoded.drop(into)

    def run(batches):
        decoder = Decoder(vocabulary)
        for batch in slices(batches, "ids"):
            found = [None if i is None else decoder.decode(i) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())],
                                             names=[*batch.schema.names, into])

    return kept.mapInArrow(run, StructType([*kept.schema, StructField(into, StringType())]))


def encode_and_decode(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id``, ``ids``, ``n_ids``, and ``decoded``: the text read back from the ids."""
    pickled = pickle.dumps(load_vocabulary(model_file))

    def run(batches):
        encoder, decoder = encoder_of(pickled), Decoder(pickle.loads(pickled))
        for batch in slices(batches):
            ids, counts = encoder.encode(texts(batch))
            null = batch.column("text").is_null()
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            decoded = [decoder.decode(ids[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids), mask=null),
                 pa.array(counts.astype(np.int32), mask=np.array(null)),
                 pa.array(decoded, pa.string(), mask=np.array(null))],
                names=["doc_id", "ids", "n_ids", "decoded"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, ids array<int>, n_ids int, decoded string")


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as ids."""
    return encode_and_decode(spark.read.parquet(table_path(data_dir, "documents")))
