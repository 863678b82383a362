"""Exact search for the vectors with the highest inner products.

With one more component, chosen so that all vectors get the same length, the
highest inner product becomes the smallest distance. Vectors are keyed by
their nearest pivot and sorted by the distance to it. By the triangle
inequality a vector is at least as far from the query as their distances to
the pivot differ. So a search starts at the query's own distance and expands
to both sides until no vector further out can be among the best.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.llm.vectors import by_length, distances, key_by_pivot, matrix, pick_pivots, usable_vectors
from canvass.session import durable, table_path

PIVOTS = 16
PART_ROWS = 8192
QUERY_ROWS = 2048  # queries searched in one task
STEP = 512  # vectors added to an annulus at a time
SLACK = 1e-6  # relative; covers the rounding of distances


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def search_part(pivots: np.ndarray, square: float, k: int):
    """A function that searches one part of a cell for a block of queries.

    ``square`` is the squared length that all vectors are brought to.
    """
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            vectors = vectors.sort_values("distance")
            rows, ids = matrix(vectors["vector"]), vectors["vec_id"].to_numpy()
            ring = vectors["distance"].to_numpy()
            asked = matrix(queries["vector"])
            pivot = pivots[[vectors["cell"].iloc[0]]]
            own = distances(np.column_stack([asked, np.zeros(len(asked))]), pivot)[:, 0]
            for query, vector, at, floor in zip(queries["vec_id"], asked, own, queries["floor"]):
                low = high = np.searchsorted(ring, at)
                scores, members = np.zeros(0), np.zeros(0, np.int64)
                reach = np.dot(vector, vector) + square
                while low > 0 or high < len(ring):
                    # No vector beyond this gap has a score of `floor` or more.
                    gap = np.sqrt(max(reach - 2 * floor, 0)) * (1 + SLACK) + SLACK * np.sqrt(reach)
                    start = max(low - STEP, np.searchsorted(ring, at - gap), 0)
                    stop = min(high + STEP, np.searchsorted(ring, at + gap, "right"))
                    if start >= low and stop <= high:
                        break
                    new = np.r_[min(start, low):low, high:max(stop, high)]
                    low, high = min(start, low), max(stop, high)
                    new = new[ids[new] != query]
                    scores = np.concatenate([scores, rows[new] @ vector])
                    members = np.concatenate([members, ids[new]])
                    top = best(scores, members, k)
                    scores, members = scores[top], members[top]
                    if len(top) == k:
                        floor = max(floor, scores[-1])
                found.append(pd.DataFrame({"query_id": query, "vec_id": members,
                                           "score": scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame(
            {"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return search


def top_k(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors of its length.

    ``vectors`` are ``vec_id, vector`` of whole numbers; ``queries`` says which
    rows ask. Returns ``query_id, rank, vec_id, score``; equal scores rank by
    ``vec_id``. A query gets fewer rows if there are fewer other vectors.
    """
    return reduce(DataFrame.unionByName, [search_length(v, queries, k) for v in by_length(vectors)])


def search_length(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """:func:`top_k` for vectors that are all equally long."""
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    square = vectors.agg(F.max(norm)).first()[0] or 0.0

    def point(v: np.ndarray) -> np.ndarray:
        return np.column_stack([v, np.sqrt(np.maximum(square - (v**2).sum(axis=1), 0))])

    chosen = pick_pivots(vectors, PIVOTS)
    pivots = point(chosen) if len(chosen) else np.zeros((1, 1))
    index, cells = key_by_pivot(vectors, pivots, PART_ROWS, point)
    asked = index.where(queries)
    blocks = -(-asked.count() // QUERY_ROWS) or 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    copies = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    search = search_part(pivots, square, k)
    keys = ["cell", "part", "block"]

    def visit(visits: DataFrame) -> DataFrame:
        parts = F.create_map(*(F.lit(int(x)) for row in cells[["cell", "parts"]].to_numpy() for x in row)) \
            if len(cells) else F.create_map(F.lit(0), F.lit(1))
        placed = visits.withColumn("part", F.explode(F.sequence(F.lit(0), parts[F.col("cell")] - 1)))
        return copies.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInPandas(
            search, "query_id bigint, vec_id bigint, score bigint")

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    home = durable(ranked(visit(asked.select("vec_id", "vector", "block", "cell",
                                             F.lit(float("-inf")).alias("floor")))))
    floors = home.where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("floor"))
    bounded = asked.join(floors, "vec_id", "left").fillna(float("-inf"), ["floor"])

    def other_cells(groups):
        """Send queries to the cells that may hold better vectors than their own cell."""
        for group in groups:
            v = matrix(group["vector"]) if len(group) else np.zeros((0, pivots.shape[1] - 1))
            far = distances(np.column_stack([v, np.zeros(len(v))]), pivots)
            reach = (v**2).sum(axis=1) + square
            gap = np.sqrt(np.maximum(reach - 2 * group["floor"], 0)) * (1 + SLACK) + SLACK * np.sqrt(reach)
            for cell, least, most in zip(cells["cell"], cells["least"], cells["most"]):
                at = far[:, int(cell)]
                near = (at - gap <= most) & (at + gap >= least) & (group["cell"] != cell)
                yield group[near].assign(cell=int(cell))

    visits = bounded.select("vec_id", "vector", "block", "cell", "floor").mapInPandas(
        other_cells, "vec_id bigint, vector array<double>, block int, cell int, floor double")
    return ranked(home.drop("rank").unionByName(visit(visits))).select(
        "query_id", "rank", "vec_id", "score")


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches for every hundredth embedding, in steps of 1/1024."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = usable_vectors(embeddings, lambda x: F.floor(x * 1024))
    return top_k(vectors, F.col("vec_id") % 100 == 0, 10)
