"""Key vectors by their nearest pivot, for exact searches in metric space."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.session import durable


def usable_vectors(embeddings: DataFrame, component=lambda x: x) -> DataFrame:
    """``vec_id`` and ``vector`` (array of double) of rows that can be compared.

    Left out are null and empty vectors and those holding null or non-finite
    components. ``component`` is applied to every component.
    """
    def finite(x: Column) -> Column:
        return F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))

    vector = F.col("embedding").cast("array<double>")
    return embeddings.select(F.col("vec_id").cast("bigint"), vector.alias("vector")) \
        .where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & (F.size("vector") > 0)) \
        .select("vec_id", F.transform("vector", component).cast("array<double>").alias("vector"))


def by_length(vectors: DataFrame) -> list[DataFrame]:
    """The vectors of each length, as only equally long ones can be compared.
    Lengths are those of the models that made the vectors, so they are few."""
    sizes = sorted(r["size"] for r in vectors.select(F.size("vector").alias("size")).distinct().collect())
    return [vectors.where(F.size("vector") == size) for size in sizes] or [vectors]


def pick_pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """``count`` vectors as pivots, picked by a hash of the id. Pivots decide
    only how fast a search is, not what it finds."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(count).collect()
    return np.array([r["vector"] for r in rows])


def matrix(column: pa.Array | pd.Series) -> np.ndarray:
    """A column of equally long vectors as a matrix."""
    if isinstance(column, pd.Series):
        return np.stack(column.to_numpy())
    return column.flatten().to_numpy().reshape(len(column), -1)


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances, a row per point."""
    squares = (points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def key_by_pivot(vectors: DataFrame, pivots: np.ndarray, part_rows: int,
                 point=lambda v: v) -> tuple[DataFrame, pd.DataFrame]:
    """Add ``cell`` (nearest pivot), ``distance`` to it and ``part``.

    A cell is dealt over parts of about ``part_rows`` rows, so a crowded cell
    becomes many tasks. Also returns a row per cell: its number of parts and
    the least and greatest distance. ``point`` maps a matrix of vectors to the
    points whose distances count.
    """
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                far = distances(point(matrix(batch.column("vector"))), pivots)
                cell = far.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cell.astype(np.int32)),
                     pa.array(far[np.arange(len(cell)), cell])],
                    names=[*batch.schema.names, "cell", "distance"])

    keyed = durable(vectors.mapInArrow(
        run, "vec_id bigint, vector array<double>, cell int, distance double"))
    cells = keyed.groupBy("cell").agg(  # a row per pivot at most
        F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias("parts"),
        F.min("distance").alias("least"), F.max("distance").alias("most"))
    bounds = cells.toPandas()
    parts = F.create_map(*(F.lit(int(x)) for row in bounds[["cell", "parts"]].to_numpy() for x in row)) \
        if len(bounds) else F.create_map(F.lit(0), F.lit(1))
    return keyed.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts[F.col("cell")]).cast("int")), bounds
