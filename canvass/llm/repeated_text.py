"""Remove passages that repeat across documents.

Two kinds of repeats are found. Sentences of a few words or more are compared
whole. Passages of ``PASSAGE`` words or more are found wherever they begin and
end, also if they cut sentences or hold only short ones: texts are marked at
words that their surroundings alone decide, so equal passages share a mark, and
from equal marks texts are compared word by word.

Case, punctuation and spacing do not count. The first occurrence stays, by
document id and position; the others are removed, and all offsets refer to the
original text.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.llm.arrow import slices, texts
from canvass.llm.shingles import word_ngrams
from canvass.session import table_path

#: Shorter units, such as headings and interjections, recur by chance.
MIN_WORDS = 5
#: Shared runs of so many words are found wherever they begin and end.
PASSAGE = 30
GRAM = 8  # words that a mark is made of
REACH = PASSAGE - GRAM + 1  # every so many n-grams in a row hold a mark
UNIT = re.compile(r"[^\n.!?]+[.!?]*")
WORD = re.compile(r"\w+")
BETWEEN = re.compile(r"(\W+)")
KEYS = ("canvass-unit-low", "canvass-unithigh")  # two hashes make one of 128 bits


def text_units(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every unit of at least ``min_words`` words: ``low, high`` (its hash),
    ``doc_id``, ``start``, ``end`` (code points) and ``again``, whether the
    document had the unit before."""
    def run(batches):
        for batch in slices(batches):
            rows, units = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                seen = set()
                for m in UNIT.finditer(text):
                    words = WORD.findall(m[0].lower())
                    if len(words) >= min_words:
                        unit = " ".join(words)
                        rows.append((doc_id, *m.span(), unit in seen))
                        units.append(unit)
                        seen.add(unit)
            if rows:
                hashed = [pd.util.hash_array(np.array(units, dtype=object), hash_key=key, categorize=False)
                          for key in KEYS]
                ids, starts, ends, again = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(h.astype(np.int64)) for h in hashed), pa.array(ids, pa.int64()),
                     pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(again)],
                    names=["low", "high", "doc_id", "start", "end", "again"])

    return known_texts(docs).mapInArrow(
        run, "low bigint, high bigint, doc_id bigint, start int, end int, again boolean")


def known_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the rows that have both."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) \
        .where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())


def repeated_sentences(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Sentences that occurred before: ``doc_id, start, end, first_doc_id``."""
    # Joining units with their first occurrences would cut up all texts twice.
    first = F.min("doc_id").over(Window.partitionBy("low", "high"))
    return text_units(docs, min_words).withColumn("first_doc_id", first) \
        .where("doc_id > first_doc_id OR again").select("doc_id", "start", "end", "first_doc_id")


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of any ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def marked_words(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions of the n-grams that are the least of any ``REACH`` in a row of
    one text. Of equal ones close together, as in a word said over and over,
    one stays."""
    if len(grams) < REACH:
        return np.zeros(0, np.int64)
    owners = np.repeat(np.arange(len(counts)), counts)
    least = sliding(np.minimum, grams, REACH)
    least[owners[:len(least)] != owners[REACH - 1:]] = 0  # not within one text
    edge = np.zeros(REACH - 1, np.uint64)
    at = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, least, edge]), REACH) == grams)
    order = np.lexsort((at, grams[at], owners[at]))
    key = np.stack([owners[at], grams[at].view(np.int64), at // REACH])[:, order]
    fresh = np.ones(len(at), bool)
    fresh[1:] = (key[:, 1:] != key[:, :-1]).any(axis=0)
    return np.sort(at[order][fresh])


def text_marks(docs: DataFrame) -> DataFrame:
    """The marks of every text: ``mark`` (hash), ``doc_id``, ``word`` (its number
    in the text) and ``start, end`` of its surroundings, ``PASSAGE`` words to
    either side."""
    def run(batches):
        for batch in slices(batches):
            found = texts(batch)
            parts = [BETWEEN.split(t) for t in found]  # words and what is between them, in turn
            grams, counts = word_ngrams([" ".join(p[::2]) for p in parts], GRAM)
            at = marked_words(grams, counts)
            owner = np.repeat(np.arange(len(counts)), counts)[at]
            word = at - (np.cumsum(counts) - counts)[owner]
            start, end = np.zeros(len(at), np.int32), np.zeros(len(at), np.int32)
            for i in np.unique(owner):
                sizes = np.fromiter(map(len, parts[i]), np.int32, len(parts[i]))
                ends = np.cumsum(sizes)[::2]
                full = sizes[::2] > 0  # a text may begin or end without a word
                starts, ends = (ends - sizes[::2])[full], ends[full]
                rows = slice(*np.searchsorted(owner, [i, i + 1]))
                start[rows] = starts[np.maximum(word[rows] - PASSAGE, 0)]
                end[rows] = ends[np.minimum(word[rows] + GRAM + PASSAGE, len(ends)) - 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[at].view(np.int64)), batch.column("doc_id").take(pa.array(owner)),
                 pa.array(word.astype(np.int32)), pa.array(start), pa.array(end)],
                names=["mark", "doc_id", "word", "start", "end"])

    return known_texts(docs).mapInArrow(run, "mark bigint, doc_id bigint, word int, start int, end int")


def equal_runs(mine: list[str], theirs: list[str], shift: int):
    """Runs ``(from, to)`` of at least ``PASSAGE`` words of ``mine`` that equal
    the words of ``theirs`` ``shift`` places on."""
    begin = max(0, -shift)
    stop = min(len(mine), len(theirs) - shift)
    for i in range(begin, stop + 1):
        if i == stop or mine[i] != theirs[i + shift]:
            if i - begin >= PASSAGE:
                yield begin, i
            begin = i + 1


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Passages of at least ``PASSAGE`` words that occurred before:
    ``doc_id, start, end, first_doc_id``."""
    known = known_texts(docs)
    first = F.min(F.struct("doc_id", "word", "start", "end")).over(Window.partitionBy("mark"))
    # Marks at the same distance from their first occurrence belong to one comparison.
    pairs = text_marks(docs).withColumn("first", first) \
        .where("doc_id > first.doc_id OR doc_id = first.doc_id AND word > first.word") \
        .groupBy("doc_id", F.col("first.doc_id").alias("first_doc_id"),
                 (F.col("word") - F.col("first.word")).alias("ahead")) \
        .agg(F.min("word").alias("word"), F.min("start").alias("start"), F.max("end").alias("end"),
             F.min("first.start").alias("first_start"), F.max("first.end").alias("first_end"))

    def part(text: str, start: str, end: str):
        return F.substring(F.col(text), F.col(start) + 1, F.col(end) - F.col(start))

    numbers = ["doc_id", "first_doc_id", "ahead", "word", "start"]
    theirs = pairs.join(known.alias("f"), F.col("first_doc_id") == F.col("f.doc_id")).select(
        *(pairs[c] for c in [*numbers, "end"]), part("f.text", "first_start", "first_end").alias("theirs"))
    both = theirs.join(known.alias("d"), theirs["doc_id"] == F.col("d.doc_id")).select(
        *(theirs[c] for c in numbers), part("d.text", "start", "end").alias("mine"), "theirs")

    def run(batches):
        for batch in slices(batches, "mine"):
            rows = []
            for doc_id, first, ahead, word, start, mine, theirs in zip(
                    *(column.to_pylist() for column in batch.columns)):
                found = list(WORD.finditer(mine))
                # Surroundings are shorter where a text begins.
                shift = min(word - ahead, PASSAGE) - min(word, PASSAGE)
                for i, j in equal_runs([m[0].lower() for m in found],
                                       [w.lower() for w in WORD.findall(theirs)], shift):
                    rows.append((doc_id, start + found[i].start(), start + found[j - 1].end(), first))
            if rows:
                ids, starts, ends, firsts = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()),
                     pa.array(firsts, pa.int64())], names=["doc_id", "start", "end", "first_doc_id"])

    return both.mapInArrow(run, "doc_id bigint, start int, end int, first_doc_id bigint")


def repeated_units(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The parts to remove: ``doc_id, start, end, first_doc_id``.

    Parts of one document do not overlap. ``first_doc_id`` is the document that
    has the part first, which is the same one if it says it twice. Rows with
    the same ``doc_id`` count as one document. Null texts and rows without an
    id have no parts.
    """
    found = repeated_sentences(docs, min_words).unionByName(repeated_runs(docs))
    before = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "first_doc_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(before), F.lit(0))
    return found.select("doc_id", F.greatest("start", covered).alias("start"), "end", "first_doc_id") \
        .where("start < end")


def remove_repeated_text(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without repeated units.

    The new column ``pieces`` (array of ``start, end``) says which parts of the
    original text are left, in order; joined they are the new ``text``. Rows
    without repeats keep their text, in one piece; null texts have null pieces.
    """
    removed = repeated_units(docs, min_words).groupBy(F.col("doc_id").alias("_id")).agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_removed"))
    length, cuts = F.length("text"), F.coalesce("_removed", F.array().cast("array<struct<start:int,end:int>>"))
    starts = F.concat(F.array(F.lit(0)), F.transform(cuts, lambda c: c["end"]))
    ends = F.concat(F.transform(cuts, lambda c: c["start"]), F.array(length))
    pieces = F.filter(F.arrays_zip(starts.alias("start"), ends.alias("end")),
                      lambda p: p["start"] < p["end"])
    joined = docs.join(removed, F.col("doc_id") == F.col("_id"), "left").withColumn(
        "pieces", F.when(F.col("text").isNotNull(), pieces))
    text = F.array_join(F.transform("pieces", lambda p: F.substring(
        F.col("text"), p["start"] + 1, p["end"] - p["start"])), "")
    return joined.select(*(text.alias("text") if c == "text" else F.col(c)
                           for c in docs.columns if c != "pieces"), "pieces")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of all documents that an earlier document has as well."""
    return repeated_units(spark.read.parquet(table_path(data_dir, "documents")))
