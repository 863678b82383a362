"""Identify the language of texts.

Each language has a probability for every piece of one fixed public
vocabulary. The probability of a word is the sum over all ways to cut it into
pieces, found by the forward algorithm; a text's is the product over its words.
Piece probabilities are fitted by expectation maximisation on a bounded sample
of labelled texts. Scoring reads every text whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.arrow import numbered, slices, texts
from canvass.llm.vocabulary import SPACE, load_vocabulary
from canvass.session import table_path

UNDETERMINED = "und"
#: Labelled texts per language, about, that the model is fitted on.
SAMPLE_PER_LANGUAGE = 300
EM_ROUNDS = 4
WORDS = re.compile(r"[^\W\d_]+")
MAX_CELLS = 400_000  # letters scored at once
MEMO_WORDS = 400_000  # distinct words whose scores a task remembers
FIT_LETTERS = 40  # longest word used for fitting
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class PieceTable:
    """Finds vocabulary pieces inside many words at once."""

    index: pd.Index
    longest: int

    @classmethod
    def build(cls, pieces: set[str]) -> PieceTable:
        hashes = [cls.piece_hash(p) for p in sorted(pieces)]
        return cls(pd.Index(np.array(hashes, np.uint64)), max(map(len, pieces)))

    @staticmethod
    def piece_hash(piece: str) -> int:
        h = 0
        for c in piece:
            h = (h * int(HASH_BASE) + ord(c)) % 2**64
        return h

    def find(self, letters: np.ndarray) -> list[np.ndarray]:
        """For each length k, the piece number of every k letters in a row.

        ``letters`` has a row per word. Missing pieces get the number after
        the last; single letters that are missing get the one after that.
        """
        found, size = [], len(self.index)
        h = np.zeros(letters.shape, np.uint64)
        for k in range(1, min(self.longest, letters.shape[1]) + 1):
            width = letters.shape[1] - k + 1
            h = h[:, :width] * HASH_BASE + letters[:, k - 1:]
            at = self.index.get_indexer(h.ravel()).reshape(h.shape)
            found.append(np.where(at < 0, size + (k == 1), at).astype(np.int32))
        return found


@dataclass
class LanguageModel:
    """Piece probabilities, one column per language.

    The two last rows are those of a missing piece (0) and an unknown letter.
    """

    languages: list[str]
    table: PieceTable
    probabilities: np.ndarray

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, over all segmentations."""
        out = np.zeros((len(words), len(self.languages)))
        for rows, letters in word_groups(words):
            out[rows] = self.forward(letters)
        return out

    def forward(self, letters: np.ndarray) -> np.ndarray:
        found, p = self.table.find(letters), self.probabilities
        scale = np.zeros((len(letters), p.shape[1]))
        sums = [np.ones_like(scale)]  # the newest last, only as many as the longest piece
        for end in range(1, letters.shape[1] + 1):
            total = np.zeros_like(scale)
            for k in range(1, min(len(found), end) + 1):
                total += sums[-k] * p[found[k - 1][:, end - k]]
            sums = [*sums[-len(found):], total]
            if end % 16 == 0:  # keeps long words within the range of floats
                scale += np.log(total)
                sums = [s / total for s in sums]
        return scale + np.log(sums[-1])


def word_groups(words: list[str]):
    """Group words by length: row numbers, and a matrix of their letters after
    a leading space mark."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    starts = np.flatnonzero(np.diff(lengths[order], prepend=-1))
    for group in np.split(order, starts[1:]) if len(order) else []:
        width = int(lengths[group[0]])
        for rows in np.array_split(group, len(group) * (width + 1) // MAX_CELLS + 1):
            joined = "".join(SPACE + words[i] for i in rows)
            codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
            yield rows, codes.astype(np.uint64).reshape(len(rows), width + 1)


def fit_pieces(table: PieceTable, counts: dict[str, int]) -> np.ndarray:
    """Piece probabilities of one language by expectation maximisation."""
    size = len(table.index)
    p = np.full(size + 2, 1 / size)
    words = [w for w in counts if len(w) <= FIT_LETTERS]
    groups = [(np.array([counts[words[i]] for i in rows], float), table.find(letters))
              for rows, letters in word_groups(words)]
    for _ in range(EM_ROUNDS):
        p[size], expected = 0, np.zeros(size + 2)
        for weight, found in groups:
            n = found[0].shape[1]
            before = np.zeros((n + 1, len(weight)))
            after = np.zeros((n + 1, len(weight)))
            before[0] = after[n] = 1
            for end in range(1, n + 1):
                for k in range(1, min(len(found), end) + 1):
                    before[end] += before[end - k] * p[found[k - 1][:, end - k]]
            for start in range(n - 1, -1, -1):
                for k in range(1, min(len(found), n - start) + 1):
                    after[start] += after[start + k] * p[found[k - 1][:, start]]
            share = weight / before[n]
            for k, at in enumerate(found, 1):
                for start in range(n - k + 1):
                    use = share * before[start] * after[start + k] * p[at[:, start]]
                    expected += np.bincount(at[:, start], use, size + 2)
        p = (expected + 0.01) / (expected.sum() + 0.01 * (size + 1))
    p[size] = 0
    p[size + 1] = 0.01 / (expected.sum() + 0.01 * (size + 1))  # alike for all languages, nearly
    return p


def sample_by_language(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` rows of each language, picked by a hash of the text.

    The share to take comes from the language's number of distinct texts, so no
    group is gathered and copies do not crowd out other texts.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("_n"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    return (rows.join(F.broadcast(counts), "lang")  # a row per language
            .where(draw < per_language / F.col("_n")).select("lang", "text"))


def fit_languages(labelled: DataFrame, model_file: str | None = None,
                  per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit a model to rows ``(text, lang)``; None if no row has both.

    Fitted on a bounded sample: about ``per_language`` texts a language.
    """
    counts: dict[str, dict[str, int]] = {}
    # Equal texts hash alike, so a much copied text could come in many times.
    for row in sample_by_language(labelled, per_language).distinct().toLocalIterator():
        of = counts.setdefault(row["lang"], {})
        for word in WORDS.findall(row["text"].lower()):
            of[word] = of.get(word, 0) + 1
    languages = sorted(lang for lang, words in counts.items() if words)
    if not languages:
        return None
    pieces = {p.lower() for p in load_vocabulary(model_file).ids if WORDS.fullmatch(p.lstrip(SPACE))
              and p.rfind(SPACE) <= 0} | {SPACE}
    table = PieceTable.build(pieces)
    fitted = np.stack([fit_pieces(table, counts[lang]) for lang in languages], axis=1)
    fitted[-1] = fitted[-1].min()
    return LanguageModel(languages, table, fitted)


def predictor(model: LanguageModel | None):
    """A function from texts to their languages and the posteriors of these."""
    memo: dict[str, int] = {}
    known = [np.zeros((0, len(model.languages) if model else 0))]

    def predict(batch: list[str]) -> tuple[list[str], np.ndarray]:
        best, score = [UNDETERMINED] * len(batch), np.zeros(len(batch))
        if model is None:
            return best, score
        found = [WORDS.findall(t.lower()) for t in batch]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        codes, words = numbered([w for ws in found for w in ws])
        if not words:
            return best, score
        if len(memo) > MEMO_WORDS:
            memo.clear()
            known[0] = known[0][:0]
        new = [w for w in words if w not in memo]
        memo.update(zip(new, range(len(memo), len(memo) + len(new))))
        known[0] = np.concatenate([known[0], model.score_words(new)])
        rows = np.fromiter(map(memo.__getitem__, words), np.int64, len(words))
        # Fractions and Roman numerals match as word characters but are no letters.
        lettered = np.fromiter((any(map(str.isalpha, w)) for w in words), bool, len(words))
        logs = np.where(lettered[:, None], known[0][rows], 0)
        full = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[full]
        totals = np.add.reduceat(logs[codes], starts)
        counted = np.add.reduceat(lettered[codes].astype(int), starts)
        posterior = np.exp(totals - totals.max(axis=1, keepdims=True))
        posterior /= posterior.sum(axis=1, keepdims=True)
        for i, p, n in zip(full, posterior, counted):
            if n:
                best[i], score[i] = model.languages[int(p.argmax())], p.max()
        return best, score

    return predict


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predict the language of every text: ``doc_id, lang_pred, score``.

    ``score`` is the posterior of the predicted language, 0 to 1. A text that
    is null or has no letter is ``und`` with score 0, as is every text if the
    model is None. Equal texts get equal results; ties go to the first
    language by name.
    """
    def run(batches):
        predict = predictor(model)
        for batch in slices(batches):
            best, score = predict(texts(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(best, pa.string()), pa.array(score)],
                names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel | None,
                    min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text has a language with at least ``min_score``.

    All columns stay as they are. Rows without any letter go. Without a model
    no language can be told apart, and all other rows stay.
    """
    def run(batches):
        predict = predictor(model)
        for batch in slices(batches):
            if model is None:
                keep = [any(map(str.isalpha, t)) for t in texts(batch)]
            else:
                keep = [b != UNDETERMINED and s >= min_score for b, s in zip(*predict(texts(batch)))]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept apart from fitting: a quarter, by checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter is held out from fitting, to measure accuracy."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit_languages(docs.where(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
