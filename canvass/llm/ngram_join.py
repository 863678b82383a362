"""Join documents whose sets of word n-grams are similar.

Documents that are equal word for word form a class, of which one member goes
on. MinHash signatures are cut into bands; documents that agree in a band are
candidates. The number of bands and their rows follow from the wanted recall.
Candidates that hang together meet in blocks of bounded size, where the full
n-gram sets of all pairs are compared. Pairs are counted where they are found
and never written out.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.arrow import slices, texts
from canvass.llm.shingles import word_ngrams
from canvass.operators.dedupe import connected_components
from canvass.session import durable, table_path

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 160
BLOCK = 128  # documents of a group compared with as many others in one task
COLUMNS = 4096  # n-grams compared at once


def choose_bands(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Bands and rows per band that find a pair of the given similarity with
    probability ``recall``.

    More rows let fewer unlike pairs through; the most that ``max_hashes``
    allows are taken.
    """
    best = None
    for rows in range(1, max_hashes + 1):
        hit = similarity ** rows
        bands = 1 if hit >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - hit))
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("max_hashes is too small for this recall")
    return best


def signatures(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, ``copy_key`` (equal for equal word sequences) and the band
    hashes; key and bands are null for texts without words."""
    seeds = np.random.default_rng(7).integers(1, 2**63, bands * rows, dtype=np.uint64) | np.uint64(1)

    def sign(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        starts = (np.cumsum(counts) - counts)[counts > 0]
        out = np.zeros((bands, len(starts)), np.uint64)
        for i, seed in enumerate(seeds):
            hashed = grams * seed
            hashed ^= hashed >> np.uint64(32)
            least = np.minimum.reduceat(hashed, starts)
            out[i // rows] = (out[i // rows] ^ least) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(i)
        return out.T.astype(np.int64)

    def run(batches):
        for batch in slices(batches):
            found = texts(batch)
            grams, counts = word_ngrams(found, words)
            signed = iter(sign(grams, counts)) if len(grams) else iter(())
            keys = [hashlib.blake2b(" ".join(t.lower().split()).encode("utf-8", "surrogatepass"),
                                    digest_size=16).digest() if n else None
                    for t, n in zip(found, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys, pa.binary()),
                 pa.array([next(signed) if n else None for n in counts], pa.list_(pa.int64()))],
                names=["doc_id", "copy_key", "bands"])

    return docs.mapInArrow(run, "doc_id bigint, copy_key binary, bands array<bigint>")


def candidate_edges(classes: DataFrame) -> DataFrame:
    """Link every class to the smallest one it shares a band with, band by band."""
    banded = classes.select("class", F.posexplode("bands").alias("band", "value"))
    hubs = (banded.groupBy("band", "value").agg(F.min("class").alias("hub"), F.max("class").alias("_last"))
            .where("hub < _last").drop("_last"))
    return (banded.join(hubs, ["band", "value"]).where("class > hub")
            .select(F.col("class").alias("src"), F.col("hub").alias("dst")).distinct())


def shared_ngrams(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set on the left shares with each on the right."""
    sets = left + right
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[columns] > 1  # the others are in one set only
    owners, columns = owners[common], columns[common]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    columns = np.cumsum(np.diff(columns, prepend=columns[:1]) > 0)
    total = np.zeros((len(left), len(right)), np.float64)
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, COLUMNS):
        a, b = np.searchsorted(columns, (start, start + COLUMNS))
        has = np.zeros((len(sets), min(COLUMNS, int(columns[-1]) + 1 - start)), np.float32)
        has[owners[a:b], columns[a:b] - start] = 1
        total += has[:len(left)] @ has[len(left):].T
    return total


def compare_blocks(similarity: float):
    """A function that links the documents of one block with those of another."""
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("class")
        low, high = group["low"].iloc[0], group["high"].iloc[0]
        sides = [group[group["block"] == b] for b in (low, high)]
        sets = [[np.frombuffer(s, np.uint64) for s in side["ngrams"]] for side in sides]
        out = {"class": group["class"], "links": 0, "root": group["class"]}
        if not (sets[0] and sets[1]):
            return pd.DataFrame(out)
        shared = shared_ngrams(*sets)
        sizes = [np.array([len(s) for s in side]) for side in sets]
        linked = shared >= similarity * (sizes[0][:, None] + sizes[1] - shared) - 1e-9
        if low == high:
            np.fill_diagonal(linked, False)
        ids, copies = ([side[c].to_numpy() for side in sides] for c in ("class", "copies"))
        roots = [i.copy() for i in ids]
        while True:  # the smallest document reachable inside the two blocks
            before = roots[0].sum(), roots[1].sum()
            far = np.iinfo(np.int64).max
            roots[0] = np.minimum(roots[0], np.where(linked, roots[1], far).min(axis=1))
            roots[1] = np.minimum(roots[1], np.where(linked.T, roots[0], far).min(axis=1))
            if before == (roots[0].sum(), roots[1].sum()):
                break
        sides = [pd.DataFrame({"class": ids[0], "links": linked @ copies[1], "root": roots[0]})]
        if low != high:
            sides.append(pd.DataFrame(
                {"class": ids[1], "links": linked.T @ copies[0], "root": roots[1]}))
        return pd.concat(sides)

    return compare


def verified_links(docs: DataFrame, classes: DataFrame, groups: DataFrame, words: int,
                   similarity: float) -> DataFrame:
    """Compare all classes of a candidate group: ``class, links, root`` per block pair."""
    blocks = groups.groupBy("component").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = (groups.join(blocks, "component")
               .join(classes.select(F.col("class").alias("node"), "copy_key", "copies"), "node")
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))

    def run(batches):
        for batch in slices(batches):
            grams, counts = word_ngrams(texts(batch), words)
            sets = [np.unique(g).tobytes() for g in np.split(grams, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(sets, pa.binary())],
                names=[*batch.schema.names[1:], "ngrams"])

    texts_of = docs.join(members, docs["doc_id"] == members["node"]).select(
        "text", F.col("node").alias("class"), "component", "block", "blocks", "copies")
    sets = texts_of.mapInArrow(run, "class bigint, component bigint, block int, blocks int, "
                                    "copies bigint, ngrams binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = sets.withColumn("other", other).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "class", "block", "copies", "ngrams")
    return pairs.groupBy("component", "low", "high").applyInPandas(
        compare_blocks(similarity), "class bigint, links bigint, root bigint")


def ngram_jaccard_join(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY,
                       recall: float = RECALL) -> DataFrame:
    """Find documents whose sets of word n-grams have a Jaccard similarity of
    at least ``similarity``.

    Returns one row per row of ``docs``: ``doc_id``; ``class_id``, the
    smallest id reachable over links; ``n_links``, the number of other
    documents linked directly, copies included; and ``kept``, true for one
    document of each class. Texts are compared lower-cased. Texts without
    words, and null texts, link with nothing. ``doc_id`` should be unique;
    rows that repeat an id and its text count as copies, and rows without an
    id are kept and link with nothing.
    """
    bands, rows = choose_bands(similarity, recall, MAX_HASHES)
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    signed = durable(signatures(docs, words, bands, rows))
    named = signed.where(F.col("doc_id").isNotNull() & F.col("copy_key").isNotNull())
    classes = durable(named.groupBy("copy_key").agg(
        F.min("doc_id").alias("class"), F.count(F.lit(1)).alias("copies"),
        F.first("bands").alias("bands")))
    groups = connected_components(candidate_edges(classes))
    found = durable(verified_links(docs, classes, groups, words, similarity))
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    joined = connected_components(found.where("class != root").select(
        F.col("class").alias("src"), F.col("root").alias("dst")))
    of_class = (classes.select("copy_key", "class", "copies").join(links, "class", "left")
                .join(joined.withColumnRenamed("node", "class"), "class", "left")
                .select("copy_key", F.coalesce("component", "class").alias("class_id"),
                        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (signed.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("copy_key"))
                          .alias("copy_key"))
            .join(of_class, "copy_key", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True))))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: the smallest id of each class stays."""
    dropped = ngram_jaccard_join(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents."""
    return ngram_jaccard_join(spark.read.parquet(table_path(data_dir, "documents")))
