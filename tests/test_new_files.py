"""Changes between loads, shared buckets, crawling into an archive, and faulty leads."""

import csv
import datetime as dt
import json
import os

import pandas as pd
import pytest

from canvass import jobs
from canvass.operators import leads as L
from canvass.operators import quality as Q
from canvass.operators import staging as S
from canvass.plans.quarantine import judged_leads, quarantine_and_export
from canvass.sources import tables as T
from canvass.sources.export import export_csv
from canvass.sources.snapshots import SnapshotTable
from tests.builders import T0, doc, landed, listing
from tests.helpers import normalise, scale_dir

DAY = dt.timedelta(days=1)


def archive(spark, files):
    """files: day, cell and ids of the places in each made-up reply."""
    return listing(spark, [(f"raw/{day}/{cell}", cell, "hostel", T0 + day * DAY, json.dumps([doc(i) for i in ids]))
                           for day, cell, ids in files])


def all_files(folder):
    return {os.path.join(d, f) for d, _, files in os.walk(folder) for f in files}


# -- crawling ------------------------------------------------------------------------

def service(batch: pd.DataFrame, fields) -> pd.DataFrame:
    """A made-up service with one place per search; the cell 'down' gets no reply."""
    bodies = [None if c == "down" else json.dumps([{"id": "0042" + c}]) for c in batch["cell_id"]]
    return batch[["cell_id", "business_type"]].assign(body=bodies)


def requests(spark, *cells):
    return spark.createDataFrame([(c, 17.0, 78.0, "hostel") for c in cells],
                                 "cell_id string, lat double, lng double, business_type string")


def test_crawl_and_load(spark):
    folder = scale_dir("sf0.001")
    places = normalise(jobs.crawl_and_load(spark, folder).collect())
    matches, centres = {}, {r["cell_id"]: (r["lat"], r["lng"]) for r in T.grid_cells(spark, folder).collect()}
    pending = {(r["cell_id"], r["business_type"]) for r in jobs.plan_crawl(spark, folder).collect()}
    for r in jobs.nearby_search(spark, folder).collect():
        if (r["cell_id"], r["business_type"]) in pending:
            matches.setdefault(r["place_id"], []).append((r["cell_id"], r["business_type"]))
    assert pending and places == normalise((p, len(m), *min(m), *centres[min(m)[0]]) for p, m in matches.items())
    assert normalise(jobs.crawl_and_load(spark, folder).collect()) == places  # nothing is open any more


# -- faulty leads ----------------------------------------------------------------------

def test_faulty_leads_are_set_aside(spark, tmp_path):
    rows = [doc("good", phone="+91 90000 00001"), doc("landline", phone="+91 40-1234 5678"), doc(None),
            doc("no area", address=None, rating=7.0), doc("silent", phone=None)]
    leads = L.leads_from_raw(landed(spark, [(d, T0) for d in rows]))
    run = quarantine_and_export(leads, str(tmp_path), dt.date(2027, 1, 1))
    assert {r["place_id"]: (r["failed_checks"], r["call_rank"]) for r in judged_leads(run).collect()} == {
        "good": (None, 1), "silent": (None, None), "landline": ("phone_format_pct", None),
        None: ("missing_place_id", None), "no area": ("missing_area,missing_city,rating_range", None)}
    assert SnapshotTable(spark, f"{tmp_path}/quarantine").read().count() == 3
    with open(run.export_path.replace("file:", ""), encoding="utf-8", newline="") as f:
        assert len(list(csv.reader(f))) == 2


def test_nothing_is_exported_without_accepted_leads(spark, tmp_path):
    leads = L.leads_from_raw(landed(spark, [(doc("x", address=None), T0)]))
    assert quarantine_and_export(leads, str(tmp_path), dt.date(2027, 1, 1)).export_path is None


def test_accepted_leads_pass_all_checks(spark):
    folder = scale_dir("odd")
    faulty = {r["place_id"] for r in jobs.quarantine_and_export(spark, folder).where("failed_checks IS NOT NULL").collect()}
    accepted = jobs.build_leads(spark, folder).collect()
    rows = spark.createDataFrame([r for r in accepted if r["place_id"] not in faulty], jobs.build_leads(spark, folder).schema)
    assert faulty and Q.enforce(Q.validate_leads(rows)) and Q.enforce(Q.validate_staging(rows.select(*S.STAGED_COLUMNS)))


def test_export_keeps_the_order_over_many_parts(spark, tmp_path):
    rows = spark.range(5000).selectExpr("5000 - id AS rank", "concat('n', 5000 - id) AS name").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = export_csv(rows, str(tmp_path), dt.date(2027, 1, 1), sort_by="rank")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    with open(path.replace("file:", ""), encoding="utf-8", newline="") as f:
        assert f.read() == "".join(f"{x}\r\n" for x in ["name", *(f"n{i}" for i in range(1, 5001))])
