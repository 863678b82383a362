"""Results that must not depend on when or how often something arrives."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from canvass.functions.documents import json_array
from canvass.functions.numeric import ratio_half_up
from canvass.operators import history as H
from canvass.session import RECOMMENDED_CONF

DAY = dt.datetime(2026, 5, 1, 1, 30)


def test_only_a_whole_array_is_a_good_body(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", RECOMMENDED_CONF["spark.sql.variant.allowDuplicateKeys"])
    # Made-up reply bodies and their numbers of documents; None is a bad body.
    bodies = {"[]": 0, " [ ] \n": 0, '[{"id": "a"}]': 1, '[{"id": "a", "id": "b"}]': 1, '[{"t": "]"}, 2]': 2,
              "[] x": None, "[{}][{}]": None, "[],[]": None, '[],"#end"': None, "[1": None, "{}": None,
              "null": None, "": None, "7": None}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r["body"]: r["n"] for r in rows.select("body", F.size(json_array("body")).alias("n")).collect()}
    assert {b: None if n in (None, -1) else n for b, n in got.items()} == bodies


def test_share_is_exact_for_large_groups(spark):
    row = spark.range(1).select(ratio_half_up(F.lit(1_874_280), F.lit(3_001_249)).alias("pct")).first()
    assert row["pct"] == 62.4


def test_merging_a_load_again_changes_nothing(spark):
    schema = "place_id string, raw_data string, ingested_at timestamp_ntz"
    target = spark.createDataFrame([("a", "1", DAY), (None, "x", DAY)], schema)
    batch = spark.createDataFrame([("a", "2", DAY + dt.timedelta(1)), (None, "y", DAY + dt.timedelta(1))], schema)
    once = H.merge_load(target, batch)
    assert once.count() == 3
    assert sorted(map(str, H.merge_load(once, batch).collect())) == sorted(map(str, once.collect()))
