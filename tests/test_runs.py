"""The daily run's gates and export, stream restarts, and approximate answers."""

import csv
import datetime as dt
import json
import math

from pyspark.sql import functions as F

from canvass import jobs
from canvass.operators import leads as L
from canvass.operators import marts as M
from canvass.operators import search
from canvass.operators import staging as S
from canvass.plans.daily import run_daily
from canvass.sources import tables
from tests.builders import T0, doc, listing
from tests.helpers import scale_dir

NOW = T0 + dt.timedelta(days=1)


def _clean_archive(spark, bad_area=False):
    area = "12 Market St, X, Ameerpet, Hyderabad, Telangana 500016, India"
    docs = [doc(pid=f"p{i}", address=area if not (bad_area and i == 0) else None, cell="c1",
                phone=f"+91 9000000{i:03d}", rating=4.5, reviews=400 - i) for i in range(5)]
    files = [(f"raw/d/r/c1/{t}.json", "c1", t, T0, json.dumps(docs if t == "restaurant" else [], indent=2))
             for t in search.SEARCH_TYPES]
    return listing(spark, files)


def test_daily_run_exports_and_reruns_quietly(spark, tmp_path):
    cells = spark.createDataFrame([("c1", 17.0, 78.0)], "cell_id string, lat double, lng double")
    arc = _clean_archive(spark)
    run = run_daily(cells, arc, str(tmp_path), NOW, dt.date(2026, 5, 2))
    assert run.status == "exported" and run.pending_searches == 0 and run.new_files == 4
    calls = run.calls.orderBy("rank").collect()
    assert [r["rank"] for r in calls] == [1, 2, 3, 4, 5]
    with open(run.export_path.replace("file:", ""), encoding="utf-8", newline="") as fh:
        rows = list(csv.reader(fh))
    assert len(rows) == 6 and rows[1][0] == calls[0]["name"]
    again = run_daily(cells, arc, str(tmp_path), NOW + dt.timedelta(days=1), dt.date(2026, 5, 3))
    assert again.status == "no new data" and again.calls.count() == 0


def test_daily_run_stops_at_failed_gate(spark, tmp_path):
    cells = spark.createDataFrame([("c1", 17.0, 78.0), ("c2", 17.1, 78.1)], "cell_id string, lat double, lng double")
    run = run_daily(cells, _clean_archive(spark, bad_area=True), str(tmp_path), NOW, dt.date(2026, 5, 2))
    assert run.status == "stopped at staging" and run.calls.count() == 0
    assert run.pending_searches == 4 and run.export_path is None


def test_leads_gate_keeps_published_tables(spark, tmp_path):
    cells = spark.createDataFrame([("c1", 17.0, 78.0)], "cell_id string, lat double, lng double")
    bad = [doc(pid=f"p{i}", cell="c1", phone="+91 1800 000 000", status="CLOSED_PERMANENTLY") for i in range(3)]
    files = [(f"raw/d/r/c1/{t}.json", "c1", t, T0, json.dumps(bad if t == "hostel" else []))
             for t in search.SEARCH_TYPES]
    run = run_daily(cells, listing(spark, files), str(tmp_path), NOW, dt.date(2026, 5, 2))
    assert run.status == "stopped at leads"
    leads = spark.read.parquet(str(tmp_path / "prod" / "leads" / "v=000000000000"))
    assert leads.count() == 3


def test_cells_with_few_places_need_little_memory(spark):
    files = [(f"raw/{i}", f"c{i}", "restaurant", T0, json.dumps([doc(pid=f"{j or ''}", cell=f"c{i}") for j in range(120)]))
             for i in range(20)]
    found = search.approx_distinct_places(listing(spark, files))
    # Sketches of fixed size take kilobytes for each cell, and miscount some of these.
    assert "approx_count_distinct" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r["documents"], r["est_places"]) for r in found.collect()} == {(120, 120.0)}


def test_approx_distinct_places_within_error(spark):
    d = scale_dir("sf0.01")
    est = {r["cell_id"]: (r["documents"], r["est_places"]) for r in jobs.approx_distinct_places(spark, d).collect()}
    docs = jobs.read_archive(spark, d).where("place_id IS NOT NULL")
    exact = {r["cell_id"]: (r["documents"], r["n"]) for r in
             docs.groupBy("cell_id").agg(F.count(F.lit(1)).alias("documents"),
                                         F.count_distinct("place_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    errs = [abs(est[c][1] - exact[c][1]) / exact[c][1] for c in exact]
    assert all(est[c][0] == exact[c][0] for c in exact)
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_percentiles_within_rank_error(spark):
    d = scale_dir("sf0.01")
    leads = L.build_leads(S.stage_with_raw(tables.landed_places(spark, d)))
    ratings = sorted(r["rating"] for r in leads.where("rating IS NOT NULL").select("rating").collect())
    n = len(ratings)
    for row in M.approx_tier_calibration(leads).collect():
        want_rank = math.ceil(row["p"] * n)
        ranks = [i + 1 for i, v in enumerate(ratings) if v == row["rating_pct"]]
        assert ranks and min(abs(r - want_rank) for r in ranks) <= 0.01 * n + 1


def test_approx_top_areas_are_exact_counts(spark):
    d = scale_dir("sf0.01")
    leads = L.build_leads(S.stage_with_raw(tables.landed_places(spark, d)))
    exact = {r["area"]: r["count"] for r in leads.where("area IS NOT NULL").groupBy("area").count().collect()}
    top = M.top_areas(leads, 20).collect()
    assert len(top) == min(20, len(exact))
    assert all(exact[r["area"]] == r["est_leads"] for r in top)
    cutoff = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    assert {a for a, c in exact.items() if c > cutoff} <= {r["area"] for r in top}


def test_quiet_rerun_writes_nothing(spark, tmp_path):
    import os
    cells = spark.createDataFrame([("c1", 17.0, 78.0)], "cell_id string, lat double, lng double")
    arc = _clean_archive(spark)
    run_daily(cells, arc, str(tmp_path), NOW, dt.date(2026, 5, 2))

    def snapshot():
        return sorted(os.path.relpath(os.path.join(d, f), tmp_path)
                      for d, _, files in os.walk(tmp_path) for f in files)

    before = snapshot()
    again = run_daily(cells, arc, str(tmp_path), NOW + dt.timedelta(days=1), dt.date(2026, 5, 3))
    assert again.status == "no new data" and snapshot() == before
