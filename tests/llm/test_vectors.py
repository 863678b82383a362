"""Vector searches against brute force over made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from canvass.llm import near_vectors as near
from canvass.llm.near_vectors import near_vectors
from canvass.llm.top_k import top_k
from canvass.llm.vectors import usable_vectors

SCHEMA = "vec_id bigint, embedding array<float>, cell string"  # `cell` clashes with a name used inside


@pytest.fixture(scope="module")
def vectors():
    """Vectors around a few centres, with near copies, ties and one crowded spot."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8))
    near = centres[draw.integers(0, 6, 250)] + draw.normal(size=(250, 8)) * 0.25
    return np.vstack([near, near[:20], np.repeat(near[:1], 40, axis=0)]).astype(np.float32)


def odd_rows(start):
    return [(start, None, "x"), (start + 1, [], "x"), (start + 2, [1.0, None] + [0.0] * 6, "x"),
            (start + 3, [float("nan")] * 8, "x"), (start + 4, [float("inf")] * 8, "x"), (start + 5, [1.0] * 3, "x")]


def test_top_k_equals_brute_force(spark, vectors):
    rows = [(i, v.tolist(), None) for i, v in enumerate(vectors)] + odd_rows(1000)
    df = usable_vectors(spark.createDataFrame(rows, SCHEMA), lambda x: F.floor(x * 64))
    got = {}
    for r in top_k(df, F.col("vec_id") % 10 == 0, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = np.floor(vectors.astype(float) * 64)
    scores = (whole @ whole.T).astype(int)
    for q in range(0, len(vectors), 10):
        others = sorted((-s, i) for i, s in enumerate(scores[q]) if i != q)[:5]
        assert got.pop(q) == [(i, -s) for s, i in others]
    assert not got


def test_near_vectors_equal_brute_force(spark, vectors):
    rows = [(i, v.tolist(), None) for i, v in enumerate(vectors)] + odd_rows(1000) + [(2000, [0.0] * 8, "x")]
    got = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows, SCHEMA), 0.95).collect()}
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    reach = np.arange(len(vectors))
    for _ in reach:
        reach = np.minimum(reach, np.where(linked, reach, len(reach)).min(axis=1))
    assert [got[i]["n_links"] for i in range(len(vectors))] == linked.sum(axis=1).tolist()
    assert [got[i]["component_id"] for i in range(len(vectors))] == reach.tolist()
    alone = [got[i] for i in (*range(1000, 1006), 2000)]
    assert all(r["n_links"] == 0 and r["component_id"] == r["vec_id"] and r["kept"] for r in alone)


def test_near_vectors_are_not_copied_for_each_comparison(spark, vectors, monkeypatch):
    stored, keep = [], near.durable

    def store(df):
        stored.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df)

    monkeypatch.setattr(near, "durable", store)
    rows = [(i, v.tolist(), None) for i, v in enumerate(vectors)]
    few = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert "Exchange" not in stored[-1]  # of the comparisons
    monkeypatch.setattr(near, "BLOCK_ROWS", 60, raising=False)
    assert sorted(near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()) == sorted(few)


def test_without_usable_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert top_k(usable_vectors(none), F.lit(True), 3).count() == 0
    assert near_vectors(none).count() == 0
    assert near_vectors(spark.createDataFrame(odd_rows(0), SCHEMA)).count() == 6


def test_vectors_of_each_length_are_compared(spark):
    rows = [(i, [1.0, float(i)], None) for i in range(6)] + [(10, [1.0, 2.0, 3.0], None), (20, [1.0, 2.0, 3.0], None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert {r["vec_id"] for r in near_vectors(df).where("n_links = 1 AND component_id = 10").collect()} == {10, 20}
    found = top_k(usable_vectors(df), F.col("vec_id") % 10 == 0, 3).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 1, 1), (0, 2, 2, 1), (0, 3, 3, 1), (10, 1, 20, 14), (20, 1, 10, 14)]
