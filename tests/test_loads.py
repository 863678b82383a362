"""Merging loads, incremental archive loading and recovery."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from canvass.operators import history as H
from canvass.session import durable
from canvass.sources import tables
from tests.builders import T0, doc, landed, listing
from tests.helpers import scale_dir


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def sequential_replay(raw):
    """Merge loads one at a time, oldest first (the definition of the replay)."""
    loads = [r["ingested_at"] for r in raw.where("ingested_at IS NOT NULL")
             .select("ingested_at").distinct().orderBy("ingested_at").collect()]
    docs = H.document_ids(raw)
    target = docs.limit(0)
    for ts in loads:
        target = durable(H.merge_load(target, docs.where(F.col("ingested_at") == F.lit(ts))))
    return target


def test_merge_scenario(spark):
    t1 = T0 + dt.timedelta(days=1)
    target = H.document_ids(landed(spark, [(doc(pid="A"), T0), (doc(pid="B", reviews=1), T0)]))
    batch = H.document_ids(landed(spark, [(doc(pid="B", reviews=2), t1), (doc(pid="B", reviews=3), t1),
                                          (doc(pid="C"), t1)]))
    out = {r["place_id"]: r for r in H.merge_load(target, batch).collect()}
    assert out["A"]["ingested_at"] == T0
    assert out["B"]["ingested_at"] == t1 and json.loads(out["B"]["raw_data"])["userRatingCount"] == 2
    assert out["C"]["ingested_at"] == t1


def test_null_ids_add_one_row_per_load(spark):
    t1 = T0 + dt.timedelta(days=1)
    raw = landed(spark, [(doc(pid=None, reviews=1), T0), (doc(pid=None, reviews=2), T0),
                         (doc(pid=None, reviews=3), t1), (None, t1)])
    rows = H.replay_loads(raw).where("place_id IS NULL").collect()
    assert len(rows) == 2


def test_one_pass_replay_equals_sequential_merges(spark):
    raw = tables.landed_places(spark, scale_dir("odd"))
    cols = ["place_id", "raw_data", "ingested_at"]
    assert _rows(H.replay_loads(raw), cols) == _rows(sequential_replay(raw), cols)


def _archive(spark):
    def body(*ids):
        return json.dumps([doc(pid=i, cell="c1") for i in ids], indent=2)

    return listing(spark, [
        ("raw/a/c1/restaurant.json", "c1", "restaurant", T0, body("p1", "p2")),
        ("raw/b/c1/restaurant.json", "c1", "restaurant", T0 + dt.timedelta(days=2), body("p2", "p3")),
        ("raw/b/c1/restaurant.json", "c1", "restaurant", T0 + dt.timedelta(days=2), body("p2", "p3")),
        ("raw/b/c1/hostel.json", "c1", "hostel", T0 + dt.timedelta(days=2), "[]"),
        ("raw/c/c1/hostel.json", "c1", "hostel", T0 + dt.timedelta(days=3), '[{"id": "p4",'),
    ])


def _places(loader):
    return _rows(loader.places(), ["place_id", "path", "position"])
