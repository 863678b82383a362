"""Weight documents so that domains reach their target shares of all tokens.

A document belongs to several domains to some degree. A classifier, fitted on
labelled documents, gives each one a posterior over the domains. Non-negative
rates per document are then fitted by projected-gradient least squares, so
that the expected tokens of every domain match the targets. A rate says how
often a document should be seen: 0 is never, 2 is twice.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.arrow import slices, texts
from canvass.llm.shingles import word_hashes
from canvass.session import durable, table_path

#: Wanted shares of all tokens.
TARGETS = {"good": 0.9, "poor": 0.095, "toxic": 0.005}
#: Labelled documents, about, that the classifier is fitted on.
SAMPLE = 3000
FEATURES = 2**15
FIT_STEPS = 100
PENALTY = 6e-5  # keeps words that few labelled documents hold from deciding
MAX_GROUPS = 10_000  # of documents that share a rate
MAX_ROUNDS = 5000
TOLERANCE = 1e-5  # of all tokens

MARKS = re.compile(r"[^\w\s]+")


@dataclass
class DomainClassifier:
    """Softmax regression over hashed words; ``weights`` has a column per domain."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of the domains for each text, and its number of words."""
        at, share, sizes = features(found)
        logits = np.tile(self.bias, (len(sizes), 1))
        full = np.flatnonzero(sizes)
        if len(full):
            starts = (np.cumsum(sizes) - sizes)[full]
            logits[full] += np.add.reduceat(self.weights[at], starts) * share[full, None]
        return softmax(logits), sizes


def features(found: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature number of each word, the weight of a text's words, and the words per text."""
    hashes, sizes = word_hashes([MARKS.sub(" ", t) for t in found])
    return (hashes % np.uint64(FEATURES)).astype(np.int32), 1 / np.sqrt(np.maximum(sizes, 1)), sizes


def softmax(logits: np.ndarray) -> np.ndarray:
    p = np.exp(logits - logits.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def fit_classifier(docs: DataFrame, labels: DataFrame, domains: list[str],
                   sample: int = SAMPLE) -> DomainClassifier:
    """Fit to ``docs (doc_id, text)`` with ``labels (doc_id, domain)``.

    Fitted on a bounded sample: about ``sample`` labelled documents, picked by
    a hash of the id. Labels outside ``domains`` and null ones are left out.
    Without any labelled text all documents get equal posteriors.
    """
    known = labels.where(F.col("domain").isin(domains)).select("doc_id", "domain")
    share = sample / max(known.count(), 1)
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id") \
        .select("text", "domain").toLocalIterator()  # about `sample` rows
    parts, wanted = [], []
    for row in rows:
        parts.append(features([row["text"] or ""]))
        wanted.append(domains.index(row["domain"]))
    model = DomainClassifier(domains, np.zeros((FEATURES, len(domains))), np.zeros(len(domains)))
    if not wanted:
        return model
    at = np.concatenate([p[0] for p in parts])
    share_of = np.concatenate([p[1] for p in parts])
    sizes = np.concatenate([p[2] for p in parts])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    truth = np.eye(len(domains))[wanted]
    moment, square = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for step in range(1, FIT_STEPS + 1):  # Adam
        logits = np.tile(model.bias, (len(sizes), 1))
        for d in range(len(domains)):
            logits[:, d] += share_of * np.bincount(owner, model.weights[at, d], len(sizes))
        error = (softmax(logits) - truth) / len(sizes)
        each = error * share_of[:, None]
        slope = np.stack([np.bincount(at, each[owner, d], FEATURES) for d in range(len(domains))],
                         axis=1) + PENALTY * model.weights
        moment = 0.9 * moment + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        model.weights -= 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        model.bias -= error.sum(axis=0)
    return model


def domain_posteriors(docs: DataFrame, model: DomainClassifier) -> DataFrame:
    """``doc_id``, ``n_tokens`` (words) and ``posteriors``, one value per domain."""
    def run(batches):
        for batch in slices(batches):
            p, sizes = model.posteriors(texts(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(list(p), pa.list_(pa.float64()))],
                names=["doc_id", "n_tokens", "posteriors"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, n_tokens bigint, posteriors array<double>")


def projected_gradient(totals: np.ndarray, least: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Rates, none below its ``least``, that bring ``rates @ totals`` closest to ``wanted``.

    Starts at 1 and moves large groups as readily as small ones. Steps gather
    pace until they overshoot.
    """
    weight = np.sqrt(np.maximum(totals.sum(axis=1), 1e-9))
    pull = totals / weight[:, None]
    step, floor = 1 / np.linalg.norm(pull, 2)**2, least * weight
    here, ahead, pace = weight, weight, 1.0
    for _ in range(MAX_ROUNDS):
        if np.abs(wanted - here @ pull).max() <= TOLERANCE * wanted.sum():
            break
        there = np.maximum(floor, ahead + step * (pull @ (wanted - ahead @ pull)))
        if (ahead - there) @ (there - here) > 0:
            ahead, pace = there, 1.0
        else:
            faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
            ahead, pace = there + (pace - 1) / faster * (there - here), faster
        here = there
    return here / weight


def fit_rates(documents: DataFrame, shares: list[float], tokens: float | None = None) -> DataFrame:
    """Add ``rate`` to ``(n_tokens, posteriors, least)`` so that domains match their
    shares. No rate is below ``least``, which is 1 at most.

    ``tokens`` is the wanted size of the mix, by default that of the input.
    Documents with nearly equal posteriors and the same ``least`` share a rate.
    The gradient needs only the expected tokens of each such group, which are
    summed once over all documents and are exact. There are at most
    ``MAX_GROUPS`` groups for each value of ``least``, whatever the number of
    documents. If the targets are out of reach, the rates come as close as
    least squares allow.
    """
    size = len(shares)
    levels = max(n for n in range(1, 101) if n == 1 or math.comb(n + size, size) <= MAX_GROUPS)
    near = F.transform("posteriors", lambda p: F.floor(p * levels).cast("int"))
    grouped = documents.withColumn("group", F.struct(near.alias("near"), "least"))
    groups = grouped.groupBy("group").agg(F.array(*(
        F.sum(F.col("n_tokens") * F.col("posteriors")[d]) for d in range(size))).alias("totals")).collect()
    totals = np.array([row["totals"] for row in groups]).reshape(-1, size)
    if not totals.any():
        return documents.withColumn("rate", F.lit(1.0))
    wanted = np.array(shares) / sum(shares) * (tokens or totals.sum())
    rates = projected_gradient(totals, np.array([row["group"]["least"] for row in groups]), wanted)
    table = documents.sparkSession.createDataFrame(
        [(row["group"], float(rate)) for row, rate in zip(groups, rates)],
        "group struct<near: array<int>, least: double>, rate double")
    return grouped.join(F.broadcast(table), "group").drop("group")


def domains_of(labels: DataFrame) -> DataFrame:
    """Domains from quality and toxicity labels: ``toxic``, else ``good`` or ``poor``."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good") \
        .when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain"))


def mix_documents(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None,
                  whole: str | None = None) -> DataFrame:
    """Rates that mix ``docs`` to the target shares of their domains.

    Returns ``doc_id, n_tokens, posteriors, rate`` for every row; posteriors
    are in the order of ``targets``. Null and empty texts have no tokens, the
    posteriors of the average document, and a rate like any other. Repeated
    rows get equal rates.

    If a domain is to stay ``whole``, documents that most likely belong to it
    get a rate of 1 or more, and the size of the mix follows from its tokens.
    The other documents make up for what those hold of other domains, as far
    as they can.
    """
    targets = targets or TARGETS
    model = fit_classifier(docs, labels, list(targets))
    known, tokens = domain_posteriors(docs, model), None
    if whole is None:
        known = durable(known.withColumn("least", F.lit(0.0)))
    else:
        share = F.col("posteriors")[list(targets).index(whole)]
        known = durable(known.withColumn("least", F.when(share >= F.array_max("posteriors"), 1.0).otherwise(0.0)))
        tokens = (known.agg(F.sum(F.col("n_tokens") * share)).first()[0] or 0.0) / targets[whole] * sum(targets.values())
    return fit_rates(known, list(targets.values()), tokens).drop("least")


def resample(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat or drop the rows of ``docs`` by the ``rate`` of their ``doc_id``.

    A rate of 1.3 gives one row, or two for about three in ten documents; a
    hash of the id decides, so a rerun gives the same rows. Rows without a
    rate stay once.
    """
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    times = F.floor(F.col("rate") + draw).cast("int")
    copies = rates.groupBy("doc_id").agg(F.max("rate").alias("rate")).select(
        F.col("doc_id").alias("_id"), times.alias("_times"))
    # All columns travel as one, so that no name can clash.
    rows = docs.select(F.struct("*").alias("row"))
    return (rows.join(copies, F.col("row.doc_id") == F.col("_id"), "left")
            .select("row", F.explode(F.array_repeat(F.lit(0), F.coalesce("_times", F.lit(1)))))
            .select("row.*"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates for all documents, by domains from the table of labels."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    mixed = mix_documents(docs, domains_of(labels))
    return mixed.select("doc_id", "n_tokens", *(
        F.col("posteriors")[i].alias(f"p_{domain}") for i, domain in enumerate(TARGETS)), "rate")
