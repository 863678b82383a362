"""Score texts with a language model of word pairs learned from the same corpus.

The chance of a word mixes two estimates: how often it followed the word
before it, and how often it occurs at all. How much the second counts depends
on how often the word before was seen, and is measured on the corpus.

Texts become chunks of word numbers once. Only distinct words and distinct
pairs of a chunk then travel: to count words, and to the part of the model
that holds a pair. A frequent first word is dealt over many parts. Each part
builds an Elias-Fano trie from the pairs sent to it, maps it into memory, and
answers with a two-byte code per pair.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.arrow import numbered, slices, texts
from canvass.llm.succinct import Trie, probability
from canvass.session import table_path, work_dir

CHUNK_TOKENS = 2_000_000
PART_WORDS = 1_500_000  # distinct words or pairs sent to one task, about
HOT_PAIRS = 200_000  # occurrences of a first word for each part it is dealt over
END = np.uint64(0)  # ends every text, and comes before its first word
CLASSES = 64  # first words are classed by the power of two of their count


def pack(values: np.ndarray) -> bytes:
    """Compress whole numbers; bytes of equal weight lie together."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    raw = pa.decompress(data[8:], size * width, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, size).T).view(kind).ravel()


def written(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """``frame`` from files in the shared folder, so that later jobs reread it."""
    frame.write.parquet(f"{folder}/{name}")
    return frame.sparkSession.read.parquet(f"{folder}/{name}")


def encode_chunks(docs: DataFrame) -> DataFrame:
    """Chunks of texts ``(doc_id, text, learn)`` as numbers of their own words.

    Words are runs of characters other than white space, with A-Z in lower
    case; each text gets one end after them.
    """
    def row(chunk: int, parts: list) -> pa.RecordBatch:
        ids, learn, sizes, words = (list(p) for p in zip(*parts))
        sizes = np.concatenate(sizes)
        codes, distinct = np.unique(np.concatenate(words), return_inverse=True)[::-1]
        learn = np.concatenate(learn)
        counts = np.bincount(codes[np.repeat(learn, sizes)], minlength=len(distinct))
        cells = [pack(np.concatenate(ids)), pack(learn.astype(np.uint8)), pack(sizes),
                 pack(codes.astype(np.uint32)), pack(distinct), pack(counts.astype(np.uint32))]
        return pa.RecordBatch.from_arrays(
            [pa.array([chunk]), pa.array([len(distinct)]), *(pa.array([c], pa.binary()) for c in cells)],
            names=["chunk", "n_words", "doc_ids", "learn", "sizes", "codes", "words", "counts"])

    def run(batches):
        from pyspark import TaskContext
        chunk, parts, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in slices(batches):
            found = [t.encode().lower().split() for t in texts(batch)]
            codes, distinct = numbered([w for words in found for w in words])
            hashed = pd.util.hash_array(np.array(distinct, dtype=object), categorize=False) \
                if distinct else np.zeros(0, np.uint64)
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            tokens = np.insert(np.maximum(hashed, 1)[codes], np.cumsum(sizes), END)
            parts.append((batch.column("doc_id").to_numpy(), np.array(batch.column("learn")),
                          sizes + 1, tokens))
            held += len(tokens)
            if held >= CHUNK_TOKENS:
                yield row(chunk, parts)
                chunk, parts, held = chunk + 1, [], 0
        if parts:
            yield row(chunk, parts)

    return docs.mapInArrow(run, "chunk bigint, n_words bigint, doc_ids binary, learn binary, "
                                "sizes binary, codes binary, words binary, counts binary")


def part_of(words: np.ndarray, parts: int) -> np.ndarray:
    return (words >> np.uint64(20)) % np.uint64(parts)


def count_words(chunks: DataFrame, parts: int) -> DataFrame:
    """Corpus counts and numbers of every chunk's words, by part of the vocabulary.

    ``totals`` comes once per part: number of distinct learned words, then the
    occurrences of words in each count class.
    """
    def send(batches):
        for batch in batches:
            for chunk, words, counts in zip(*(batch.column(c).to_pylist() for c in ("chunk", "words", "counts"))):
                words, counts = unpack(words, np.uint64), unpack(counts, np.uint32)
                to = part_of(words, parts)
                for part in np.unique(to):
                    here = to == part
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(part)]), pa.array([chunk]), pa.array([pack(words[here])], pa.binary()),
                         pa.array([pack(counts[here])], pa.binary())], names=["part", "chunk", "words", "counts"])

    def count(group: pd.DataFrame) -> pd.DataFrame:
        words = [unpack(w, np.uint64) for w in group["words"]]
        counts = np.concatenate([unpack(c, np.uint32) for c in group["counts"]])
        distinct, at = np.unique(np.concatenate(words), return_inverse=True)
        totals = np.bincount(at, counts, len(distinct)).astype(np.int64)
        numbers = np.arange(len(distinct)) * parts + group["part"].iloc[0]
        cuts = np.cumsum([len(w) for w in words])[:-1]
        by_class = np.bincount(count_class(totals), totals, CLASSES).astype(np.int64)
        return pd.DataFrame({
            "chunk": group["chunk"], "part": group["part"],
            "a": [pack(x) for x in np.split(totals[at], cuts)],
            "b": [pack(x) for x in np.split(numbers[at], cuts)],
            "totals": [[int((totals > 0).sum()), *by_class.tolist()], *[None] * (len(group) - 1)]})

    return chunks.select("chunk", "words", "counts").mapInArrow(
        send, "part bigint, chunk bigint, words binary, counts binary").groupBy("part").applyInPandas(
        count, "chunk bigint, part bigint, a binary, b binary, totals array<bigint>")


def count_class(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(float))[1].clip(0, CLASSES - 1)


def summed(frame: DataFrame, size: int) -> np.ndarray:
    """Sum of the arrays in ``totals``, position by position."""
    row = frame.agg(*(F.sum(F.col("totals")[i]) for i in range(size))).first()
    return np.array([int(v or 0) for v in row])


class Chunk:
    """A chunk's texts together with what the corpus says about its words."""

    def __init__(self, group: pd.DataFrame, parts: int):
        own = group[group["codes"].notna()].iloc[0]
        self.doc_ids, self.sizes = unpack(own["doc_ids"], np.int64), unpack(own["sizes"], np.int64)
        self.learn = unpack(own["learn"], np.uint8).astype(bool)
        words, codes = unpack(own["words"], np.uint64), unpack(own["codes"], np.uint32)
        counts, numbers = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        to = part_of(words, parts)
        for part, a, b in group.loc[group["kind"] == 1, ["part", "a", "b"]].itertuples(index=False):
            counts[to == part], numbers[to == part] = unpack(a, np.int64), unpack(b, np.int64)
        if len(numbers) and numbers.max() >= 2**32:
            raise ValueError("more than four billion distinct words")
        end = np.searchsorted(words, END)
        before = np.concatenate([[end], codes[:-1]]).astype(np.uint32)
        self.counts, self.counts_before = counts[codes], counts[before]
        pairs = (numbers[before] << 32 | numbers[codes]).astype(np.uint64)
        # Distinct pairs, where each token's pair is, and the first token that has it.
        self.pairs, first, self.pair_of = np.unique(pairs, return_index=True, return_inverse=True)
        self.context_counts = self.counts_before[first]

    def parts(self, parts: int) -> np.ndarray:
        """The model part of each pair; frequent first words have several."""
        first, second = self.pairs >> np.uint64(32), self.pairs & np.uint64(2**32 - 1)
        spread = (self.context_counts // HOT_PAIRS + 1).astype(np.uint64)
        mixed = (first + second % spread * np.uint64(0x9E3779B1)) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(32)) % np.uint64(parts)


def send_pairs(words_parts: int, pair_parts: int):
    """A function that sends the distinct pairs of a chunk to the parts of the model."""
    def send(group: pd.DataFrame) -> pd.DataFrame:
        chunk = Chunk(group, words_parts)
        learned = np.repeat(chunk.learn, chunk.sizes)
        counts = np.bincount(chunk.pair_of[learned], minlength=len(chunk.pairs)).astype(np.uint32)
        to, rows = chunk.parts(pair_parts), []
        for part in np.unique(to):
            here = to == part
            pairs = chunk.pairs[here]
            new = np.diff(pairs >> np.uint64(32), prepend=np.uint64(2**33)) != 0
            rows.append((int(part), group["chunk"].iloc[0], pack(np.diff(pairs, prepend=np.uint64(0))),
                         pack(counts[here]), pack(chunk.context_counts[here][new])))
        return pd.DataFrame(rows, columns=["part", "chunk", "pairs", "counts", "context_counts"])

    return send


def answer_pairs(group: pd.DataFrame) -> pd.DataFrame:
    """Build one part of the model and look up the pairs of every chunk in it.

    ``totals`` comes once per part: how many pairs were seen once, by the
    count class of their first word.
    """
    pairs = [np.cumsum(unpack(p, np.uint64), dtype=np.uint64).astype(np.int64) for p in group["pairs"]]
    counts = np.concatenate([unpack(c, np.uint32) for c in group["counts"]])
    contexts = np.concatenate([np.unique(p >> 32) for p in pairs])
    before = np.concatenate([unpack(c, np.int64) for c in group["context_counts"]])
    contexts, first = np.unique(contexts, return_index=True)
    before = before[first]
    distinct, at = np.unique(np.concatenate(pairs), return_inverse=True)
    times = np.bincount(at, counts, len(distinct)).astype(np.int64)
    distinct, times = distinct[times > 0], times[times > 0]
    before = before[np.searchsorted(contexts, distinct >> 32)]
    once = np.bincount(count_class(before[times == 1]), minlength=CLASSES)
    with tempfile.TemporaryDirectory() as folder:
        trie = Trie.build(distinct >> 32, distinct & (2**32 - 1), times / before).mapped(folder)
        codes = [pack(trie.find(p >> 32, p & (2**32 - 1))) for p in pairs]
    return pd.DataFrame({"chunk": group["chunk"], "part": group["part"], "a": codes,
                         "totals": [once.tolist(), *[None] * (len(group) - 1)]})


def score_chunk(words_parts: int, pair_parts: int, n_tokens: int, n_words: int, unseen: np.ndarray):
    """A function that scores the texts of a chunk.

    ``unseen`` is the share of single words in the mix, by the count class of
    the word before.
    """
    def score(group: pd.DataFrame) -> pd.DataFrame:
        chunk = Chunk(group, words_parts)
        codes, to = np.zeros(len(chunk.pairs), np.uint16), chunk.parts(pair_parts)
        for part, a in group.loc[group["kind"] == 2, ["part", "a"]].itertuples(index=False):
            codes[to == part] = unpack(a, np.uint16)
        alone = (chunk.counts + 0.5) / (n_tokens + 0.5 * (n_words + 1))
        share = unseen[count_class(chunk.counts_before)]
        mixed = share * alone + (1 - share) * probability(codes)[chunk.pair_of]
        starts = np.cumsum(chunk.sizes) - chunk.sizes
        return pd.DataFrame({
            "doc_id": chunk.doc_ids, "held_out": ~chunk.learn, "n_tokens": chunk.sizes,
            "n_known": np.add.reduceat((chunk.counts > 0).astype(np.int64), starts), "train_tokens": n_tokens,
            "base_score": np.add.reduceat(np.log10(alone), starts),
            "score": np.add.reduceat(np.log10(mixed), starts)})

    return score


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text of ``docs`` by a model learned from the rows where ``learn`` holds.

    Returns a row per row: ``doc_id``, ``held_out`` (not learned from),
    ``n_tokens`` (words and one end), ``n_known`` (those seen in learning),
    ``train_tokens``, ``base_score`` (log10 probability by single words) and
    ``score`` (by the model). A null text is empty; an unseen word has the
    chance of half an occurrence. ``doc_id`` must not be null.
    """
    folder = work_dir(docs.sparkSession, "lm")
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    chunks = written(encode_chunks(rows), folder, "chunks")
    sent = chunks.agg(F.sum("n_words")).first()[0] or 0
    word_parts, pair_parts = (int(sent * times // PART_WORDS) + 1 for times in (1, 6))
    words = written(count_words(chunks, word_parts), folder, "words")
    n_words, *by_class = summed(words, CLASSES + 1).tolist()
    n_tokens = sum(by_class)

    def by_chunk(*more: DataFrame) -> DataFrame:
        own = chunks.drop("n_words", "counts").withColumn("kind", F.lit(0))
        all_rows = own.unionByName(words.drop("totals").withColumn("kind", F.lit(1)), True)
        for frame in more:
            all_rows = all_rows.unionByName(frame.drop("totals").withColumn("kind", F.lit(2)), True)
        return all_rows.groupBy("chunk")

    pairs = by_chunk().applyInPandas(
        send_pairs(word_parts, pair_parts),
        "part bigint, chunk bigint, pairs binary, counts binary, context_counts binary")
    answers = written(pairs.groupBy("part").applyInPandas(
        answer_pairs, "chunk bigint, part bigint, a binary, totals array<bigint>"), folder, "answers")
    once = summed(answers, CLASSES)
    # A pair seen once would have been new, had its text been left out.
    unseen = np.clip((once + 1) / (np.array(by_class) + 1), 1e-3, 1)
    return by_chunk(answers).applyInPandas(
        score_chunk(word_parts, pair_parts, n_tokens, n_words, unseen),
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a fifth is held out from learning, by checksum of the id."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 != 1)
