"""Align the tokens of two vocabularies over a corpus.

Both vocabularies cut the same bytes. Offsets where tokens of both end divide a
text into groups; two tokens are linked where their bytes overlap. Equal texts
are tokenised and aligned once: texts are shuffled whole, links of a pair of
ids are counted with the number of copies, and measures go back to the
documents by a join.
"""

from __future__ import annotations

import json
import os
import pickle
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.arrow import slices, texts
from canvass.llm.copies import join_copies
from canvass.llm.vocabulary import SPACE, default_model_file
from canvass.session import durable, table_path, work_dir

#: Pairs of ids, the most frequent ones, whose counts every task gets. The
#: counts of all other pairs come by a shuffled join.
COMMON_PAIRS = 1_000_000
#: Ids of ``a``, in bytes, that a task links at a time.
ALIGNED_BYTES = 1_000_000
#: How the byte-level vocabulary cuts texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones
    stand for themselves, all others for letters from 256 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_tokens(file: str) -> dict[bytes, int]:
    """Bytes and ids of the merged tokens in a byte-level vocabulary file.

    Ids must be in the order of merging, so that they can serve as ranks.
    """
    with open(file, encoding="utf-8") as f:
        stored = json.load(f)
    model, letters = stored["model"], byte_letters()
    special = {t["content"] for t in stored["added_tokens"]}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{file}: ids are not in the order of merging")
    return {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}


@dataclass
class Pieces:
    """The bytes of all tokens of a vocabulary, one after the other."""

    joined: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Pieces:
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths)

    def spell(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        first = self.starts[ids] - (np.cumsum(lengths) - lengths)
        return self.joined[np.repeat(first, lengths) + np.arange(lengths.sum())].tobytes()


class Aligner:
    """Tokenises texts by both vocabularies; picklable, for use in tasks."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece
        self.ranks = byte_level_tokens(byte_file)
        by_id = {i: token for token, i in self.ranks.items()}
        with open(piece_file, "rb") as f:
            self.model = f.read()
        library = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        spelled = [bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace(SPACE, " ").encode()
                   for i, p in enumerate(map(library.id_to_piece, range(library.get_piece_size())))]
        self.a = Pieces.of([by_id.get(i, b"") for i in range(max(by_id) + 1)])
        self.b = Pieces.of(spelled)

    def open(self) -> None:
        """Load both libraries in the process of a task."""
        import sentencepiece
        import tiktoken
        self.encode_a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=self.ranks,
                                          special_tokens={}).encode_ordinary
        self.groups = GroupSpeller(max(len(self.a.lengths), len(self.b.lengths)))
        library = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        self.encode_b = lambda text: library.encode(text, num_threads=1)

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text with a space in front, by both vocabularies. None at
        all if one of them does not give back exactly these bytes."""
        wanted = b" " + text.encode()
        a = np.array(self.encode_a(" " + text), np.int32)
        b = np.array(self.encode_b(text), np.int32)
        if not text or self.a.spell(a) != wanted or self.b.spell(b) != wanted:
            return a[:0], b[:0]
        return a, b


@lru_cache(maxsize=1)
def aligner_of(pickled: bytes) -> Aligner:
    aligner = pickle.loads(pickled)
    aligner.open()
    return aligner


@dataclass
class Links:
    """Links of tokens in a row: positions in ``a`` and ``b``, and whether a group ends."""

    a: np.ndarray
    b: np.ndarray
    closes: np.ndarray


def link(a_lengths: np.ndarray, b_lengths: np.ndarray) -> Links:
    """Link tokens that share bytes. Between two neighbouring ends, of
    whichever vocabulary, lies exactly one link."""
    size = int(a_lengths.sum()) + 1
    ends = np.zeros((2, size), bool)
    ends[0, np.cumsum(a_lengths)] = ends[1, np.cumsum(b_lengths)] = True
    at = np.flatnonzero(ends[0] | ends[1])
    a, b = ends[0, at], ends[1, at]
    return Links(np.cumsum(a) - a, np.cumsum(b) - b, a & b)


class GroupSpeller:
    """Writes groups as text: ids of ``a``, a bar, ids of ``b``; a semicolon between groups."""

    def __init__(self, count: int):
        self.count = count  # of ids
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(count)]

    def spell(self, a: np.ndarray, b: np.ndarray, links: Links) -> str:
        last_a, last_b = links.a[links.closes], links.b[links.closes]
        # Ids of `a` stand behind those of `b` from earlier groups, and the other way round.
        a_place = np.arange(len(a)) + np.repeat(np.append(0, last_b[:-1] + 1), np.diff(last_a, prepend=-1))
        b_place = np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
        entries = np.empty(len(a) + len(b), np.int64)
        entries[a_place], entries[b_place] = a, b
        entries[a_place[last_a]] += self.count
        entries[b_place[last_b]] += 2 * self.count
        return "".join(map(self.written.__getitem__, entries.tolist()))[:-1]


def stored_as(count: int) -> np.dtype:
    return np.min_scalar_type(max(count - 1, 0))


def align_texts(docs: DataFrame, aligner: bytes, folder: str) -> DataFrame:
    """Align every distinct text of ``docs`` once, and store the result in a new folder.

    Columns: ``digest`` (SHA-256 of the text), ``copies``, the ids ``a`` and
    ``b`` as bytes, the numbers of ids, groups and links, and ``groups``, a
    digest of the groups or ''. A null text counts as empty.
    """
    distinct = docs.groupBy(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")) \
        .agg(F.count(F.lit(1)).alias("copies")).withColumn("digest", F.sha2("text", 256))
    names = ["a", "b", "n_a", "n_b", "n_groups", "n_links", "groups"]

    def run(batches):
        from hashlib import sha256
        both = aligner_of(aligner)
        types = stored_as(len(both.a.lengths)), stored_as(len(both.b.lengths))
        for batch in slices(batches):
            rows = []
            for text in texts(batch):
                a, b = both.tokens(text)
                links = link(both.a.lengths[a], both.b.lengths[b])
                groups = sha256(both.groups.spell(a, b, links).encode()).hexdigest() if len(a) else ""
                rows.append((a.astype(types[0]).tobytes(), b.astype(types[1]).tobytes(), len(a), len(b),
                             int(links.closes.sum()), len(links.closes), groups))
            kinds = [pa.binary()] * 2 + [pa.int64()] * 4 + [pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), batch.column("copies"), *map(pa.array, zip(*rows), kinds)],
                names=["digest", "copies", *names])

    distinct.mapInArrow(run, "digest string, copies bigint, a binary, b binary, n_a bigint, n_b bigint, "
                             "n_groups bigint, n_links bigint, groups string") \
        .write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def linked_keys(batch: pa.RecordBatch, a: Pieces, b: Pieces) -> np.ndarray:
    """One number for the pair of ids of each link in a batch of aligned texts."""
    def ids(name: str, pieces: Pieces) -> np.ndarray:
        joined = b"".join(batch.column(name).to_pylist())
        return np.frombuffer(joined, stored_as(len(pieces.lengths))).astype(np.int64)

    of_a, of_b = ids("a", a), ids("b", b)
    links = link(a.lengths[of_a], b.lengths[of_b])
    return of_a[links.a] * len(b.lengths) + of_b[links.b]


def count_pairs(aligned: DataFrame, a: Pieces, b: Pieces) -> DataFrame:
    """``pair``, ``a_id``, ``b_id``, ``links`` (in all copies of all texts) and
    ``best``: whether no other id of ``a`` has more links with ``b_id``."""
    def run(batches):
        for batch in slices(batches, "a", ALIGNED_BYTES):
            keys = linked_keys(batch, a, b)
            weights = np.repeat(batch.column("copies").to_numpy(), batch.column("n_links").to_numpy())
            sums = pd.Series(weights).groupby(keys).sum()
            yield pa.RecordBatch.from_arrays([pa.array(sums.index.to_numpy(), pa.int64()),
                                              pa.array(sums.to_numpy(), pa.int64())], names=["pair", "links"])

    size = len(b.lengths)
    pairs = aligned.select("copies", "a", "b", "n_links").mapInArrow(run, "pair bigint, links bigint") \
        .groupBy("pair").agg(F.sum("links").alias("links")) \
        .select("pair", F.expr(f"pair div {size}").alias("a_id"), (F.col("pair") % size).alias("b_id"), "links")
    pairs = durable(pairs)
    most = pairs.groupBy("b_id").agg(F.max("links").alias("most"))
    return pairs.join(F.broadcast(most), "b_id").select(  # a row per id of `b`
        "pair", "a_id", "b_id", "links", (F.col("links") == F.col("most")).alias("best"))


def measure_texts(aligned: DataFrame, pairs: DataFrame, a: Pieces, b: Pieces,
                  common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """``digest``, ``n_best`` and ``count_sum`` of every aligned text."""
    common = pairs.orderBy(F.desc("links"), "pair").limit(common_pairs).select("pair", "links", "best") \
        .toPandas().sort_values("pair")
    known, counts, best = (common[c].to_numpy() for c in ("pair", "links", "best"))

    def run(batches):
        for batch in slices(batches, "a", ALIGNED_BYTES):
            keys = linked_keys(batch, a, b)
            owner = np.repeat(np.arange(batch.num_rows), batch.column("n_links").to_numpy())
            at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
            found = known[at] == keys if len(known) else np.zeros(len(keys), bool)
            sums, hits = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums, owner[found], counts[at[found]])
            np.add.at(hits, owner[found], best[at[found]].astype(np.int64))
            digests = batch.column("digest")
            # Texts get negative pairs of their own: they meet no count, and spread over all tasks.
            own = pa.array(np.arange(-1, -1 - batch.num_rows, -1))
            yield pa.RecordBatch.from_arrays(
                [digests, own, pa.nulls(len(own), pa.int64()), pa.array(hits), pa.array(sums)], names=columns)
            rare, times = np.unique(np.stack([owner[~found], keys[~found]]), axis=1, return_counts=True)
            none = pa.nulls(len(times), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [digests.take(pa.array(rare[0])), pa.array(rare[1]), pa.array(times), none, none], names=columns)

    columns = ["digest", "pair", "times", "n_best", "count_sum"]
    parts = aligned.select("digest", "a", "b", "n_links").mapInArrow(
        run, "digest string, pair bigint, times bigint, n_best bigint, count_sum bigint")
    times = F.col("times")
    return parts.join(pairs.select("pair", "links", "best"), "pair", "left").groupBy("digest").agg(
        F.sum(F.coalesce("n_best", F.when(F.col("best"), times).otherwise(0))).alias("n_best"),
        F.sum(F.coalesce("count_sum", times * F.col("links"))).alias("count_sum"))


def align_vocabularies(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None,
                       common_pairs: int = COMMON_PAIRS) -> tuple[DataFrame, DataFrame]:
    """Align a byte-level vocabulary with a SentencePiece one over ``docs``.

    Returns the table of linked ids (see :func:`count_pairs`), and for every
    row of ``docs``: ``doc_id``; the numbers of tokens, groups and links;
    ``n_best``, the links whose pair is the most frequent one of its SentencePiece
    id; ``count_sum``, the frequencies of all its links; and ``groups_sha256``.
    Texts that are null, empty, or not spelled exactly by both vocabularies
    have zeros and ''. Files default to those in ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    aligner = Aligner(byte_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                      piece_file or default_model_file())
    aligned = align_texts(docs, pickle.dumps(aligner), work_dir(spark, "aligned"))
    pairs = durable(count_pairs(aligned, aligner.a, aligner.b))
    measured = measure_texts(aligned, pairs, aligner.a, aligner.b, common_pairs)
    groups = durable(aligned.drop("a", "b").join(measured, "digest"))
    rows = docs.select("doc_id", F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256).alias("digest"))
    return pairs, join_copies(rows, groups, "digest", "copies", docs.count()).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def vocabulary_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies align in each document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).withColumn("doc_id", F.col("doc_id").cast("bigint"))
    return align_vocabularies(docs)[1]
