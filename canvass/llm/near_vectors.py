"""Find near-duplicate embeddings by an exact range join.

On vectors of length one a least cosine is a greatest distance. Vectors are
sorted by their nearest pivot and packed into blocks. By the triangle
inequality, two blocks whose distances to a pivot lie further apart than that
hold no link; all others are compared. Blocks are stored once and read by
every task that compares them, so the space needed grows with the number of
vectors, not of comparisons. Links are counted where they are found and never
written out as pairs.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.vectors import by_length, distances, matrix, pick_pivots
from canvass.operators.dedupe import connected_components
from canvass.session import durable, table_path

COSINE = 0.9
PIVOTS = 8
BLOCK_ROWS = 8192
CHUNK = 512


def unit(rows: np.ndarray) -> np.ndarray:
    """The rows as vectors of length one, in double precision."""
    rows = rows.astype(np.float64)
    return rows / np.sqrt((rows**2).sum(axis=1))[:, None]


def usable_rows(batches):
    """The rows of Arrow batches whose ``vector`` has a direction: neither zero
    nor holding null or non-finite components."""
    for batch in batches:
        vectors = batch.column("vector")
        parts = vectors.flatten()
        sound = pc.fill_null(pc.is_finite(parts), False).to_numpy(zero_copy_only=False).reshape(len(batch), -1).all(axis=1)
        batch = batch.filter(pa.array(sound))
        if batch.num_rows:
            with np.errstate(over="ignore"):
                squares = (matrix(batch.column("vector")).astype(np.float64)**2).sum(axis=1)
            yield batch.filter(pa.array(squares > 0))


def link_blocks(cosine: float):
    """A function that links the vectors of one block with those of another, or of itself."""
    def compare(ids: np.ndarray, rows: np.ndarray, names: np.ndarray, others: np.ndarray, same: bool):
        group = np.arange(len(ids))  # of linked vectors in the first block
        least = ids.copy()  # smallest id of each group, those of the second block included
        linked_to = np.full(len(names), -1)
        counts, more = np.zeros(len(names), np.int64), np.zeros(len(ids), np.int64)
        for start in range(0, len(names), CHUNK):
            linked = others[start:start + CHUNK] @ rows.T >= cosine
            if same:
                linked &= names[start:start + CHUNK, None] != ids
            found = np.flatnonzero(linked.any(axis=1))
            if len(found):
                counts[start + found] = linked[found].sum(axis=1)
                more += linked[found].sum(axis=0)
            for i in found:
                members = np.unique(group[linked[i]])
                first = members[0]
                if len(members) > 1:
                    group[np.isin(group, members)] = first
                least[first] = min(least[members].min(), names[start + i])
                linked_to[start + i] = np.flatnonzero(linked[i])[0]
        touched = np.flatnonzero(linked_to >= 0)
        at_home = np.flatnonzero(least[group] != ids) if same else np.flatnonzero(more)
        return (np.concatenate([names[touched], ids[at_home]]),
                np.concatenate([counts[touched], np.zeros(len(at_home), np.int64) if same else more[at_home]]),
                np.concatenate([least[group[linked_to[touched]]], least[group[at_home]]]))

    def run(batches):
        for batch in batches:
            for pair in batch.to_pylist():
                ids, names = (np.frombuffer(pair[c], np.int64) for c in ("ids", "other_ids"))
                rows, others = (unit(np.frombuffer(pair[c], pair["kind"]).reshape(len(i), -1))
                                for c, i in (("vectors", ids), ("other_vectors", names)))
                found = compare(ids, rows, names, others, pair["block"] == pair["other_block"])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["vec_id", "links", "root"])

    return run


def link_vectors(vectors: DataFrame, cosine: float) -> DataFrame:
    """Links among equally long vectors, as counted for each pair of blocks:
    ``vec_id``, ``links`` and ``root``, a smaller id it is linked with over others."""
    usable = vectors.mapInArrow(usable_rows, vectors.schema)
    chosen = pick_pivots(usable, PIVOTS)
    pivots = unit(chosen) if len(chosen) else np.zeros((1, 1))
    radius = float(np.sqrt(2 - 2 * cosine) + 1e-9)
    count = -(-vectors.count() // BLOCK_ROWS) or 1

    def key(batches):
        for batch in batches:
            if batch.num_rows:
                far = distances(unit(matrix(batch.column("vector"))), pivots)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(far.argmin(axis=1).astype(np.int32)), pa.array(far.min(axis=1))],
                    names=[*batch.schema.names, "cell", "distance"])

    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                rows, ids = matrix(batch.column("vector")), batch.column("vec_id").to_numpy()
                far = distances(unit(rows), pivots)
                yield pa.RecordBatch.from_pylist([{
                    "ids": ids.tobytes(), "vectors": rows.tobytes(), "kind": rows.dtype.str,
                    "least": far.min(axis=0).tolist(), "most": far.max(axis=0).tolist()}])

    keyed = usable.mapInArrow(key, f"vec_id bigint, vector {vectors.schema['vector'].dataType.simpleString()}, cell int, distance double")
    # Equal vectors are told apart by their ids, so many copies fill many blocks.
    blocks = durable(keyed.repartitionByRange(count, "cell", "distance", "vec_id").select("vec_id", "vector").mapInArrow(
        pack, "ids binary, vectors binary, kind string, least array<double>, most array<double>")
        .coalesce(count).withColumn("block", F.monotonically_increasing_id()))
    others = blocks.drop("kind").select(*(F.col(c).alias(f"other_{c}") for c in blocks.columns if c != "kind"))

    def within(low: str, high: str):
        return F.forall(F.zip_with(low, high, lambda a, b: a - b), lambda gap: gap <= radius)

    pairs = blocks.join(others.hint("shuffle_replicate_nl"), (F.col("block") <= F.col("other_block"))
                        & within("least", "other_most") & within("other_least", "most"))
    return durable(pairs.select("block", "other_block", "kind", "ids", "vectors", "other_ids", "other_vectors").mapInArrow(
        link_blocks(cosine), "vec_id bigint, links bigint, root bigint").coalesce(count * 8))


def near_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``, greater than 0.

    Returns one row per row of ``embeddings``: ``vec_id``; ``n_links``, the
    number of other vectors linked directly; ``component_id``, the smallest id
    reachable over links; and ``kept``, true for one vector of each component.
    Only vectors of equal length are compared. Those that are null, zero, or
    hold null or non-finite components link with nothing. ``vec_id`` must be unique.
    """
    single = embeddings.schema["embedding"].dataType.simpleString() == "array<float>"
    vector = F.col("embedding") if single else F.col("embedding").cast("array<double>")
    vectors = embeddings.select(F.col("vec_id").cast("bigint"), vector.alias("vector")) \
        .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0))
    found = reduce(DataFrame.unionByName, [link_vectors(v, cosine) for v in by_length(vectors)])
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    joined = connected_components(found.where("vec_id != root").select(
        F.col("vec_id").alias("src"), F.col("root").alias("dst")))
    return (embeddings.select(F.col("vec_id").cast("bigint")).join(links, "vec_id", "left")
            .join(joined.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
