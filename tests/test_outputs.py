"""CSV export round trip, clusters against brute force, crawl writing and refinement."""

import csv
import datetime as dt
import io
import json
import math
import os

import pandas as pd
import pytest

from canvass.operators import dedupe as D
from canvass.operators import grid, marts, search
from canvass.sources.export import export_csv

CALL_SCHEMA = ("rank bigint, name string, area string, city string, business_type string, phone string, "
               "rating double, review_count bigint, priority_tier string, website string, google_maps_url string")


def test_csv_round_trip_and_replace(spark, tmp_path):
    # Made-up call-list rows with quotes, commas, line breaks, padding and Telugu text.
    rows = [
        (1, 'Rao\'s "Best", Café', "Ameerpet", "Hyderabad", "restaurant", "+919000000001", 4.5, 10, "HIGH", None, "u1"),
        (2, "  padded  ", "", "Line\nbreak", "hostel", "+919000000002", None, None, "LOW", "", "u2"),
        (3, "తెలుగు పేరు", "a,b", "c", "cafe", "+919000000003", 3.0, 1, "LOW", "w", "u3"),
    ]
    df = spark.createDataFrame(rows, CALL_SCHEMA)
    path = export_csv(df, str(tmp_path), dt.date(2027, 1, 1), sort_by="rank")
    local = path.replace("file:", "")
    raw = open(local, "rb").read()
    assert raw.count(b"\r\n") == 4 and raw.endswith(b"\r\n")
    text = raw.decode("utf-8")
    parsed = list(csv.reader(io.StringIO(text, newline="")))
    assert parsed[0] == ["name", "area", "city", "business_type", "phone", "rating", "review_count",
                         "priority_tier", "website", "google_maps_url"]
    assert parsed[1][0] == 'Rao\'s "Best", Café' and parsed[2][0] == "  padded  "
    assert parsed[2][2] == "Line\nbreak" and parsed[3][1] == "a,b"
    assert [p[0] for p in parsed[1:]] == [r[1] for r in rows]
    export_csv(df.where("rank = 1"), str(tmp_path), dt.date(2027, 1, 1), sort_by="rank")
    again = list(csv.reader(io.StringIO(open(local, encoding="utf-8").read(), newline="")))
    assert len(again) == 2
    assert sorted(os.listdir(os.path.dirname(local))) == ["leads.csv"] or \
        [n for n in os.listdir(os.path.dirname(local)) if not n.startswith(".")] == ["leads.csv"]


def _lead(pid, name, phone, lat, lng):
    return (pid, name, phone, lat, lng)


def test_clusters_match_brute_force(spark):
    # Made-up leads: a chain linked by nearness, a shared phone, and loners.
    leads = [
        _lead("a", "Tea Hub", None, 17.0, 78.0),
        _lead("b", " tea hub ", None, 17.0, 78.0004),      # 42 m from a
        _lead("c", "TEA HUB", None, 17.0, 78.0008),        # 42 m from b, 85 m from a
        _lead("d", "Tea Hub", None, 17.0, 78.01),          # far away
        _lead("e", "Other", "+911", 10.0, 70.0),
        _lead("f", "Else", "+911", 12.0, 72.0),
        _lead("g", "Else", "", 12.0, 72.0),                # empty phone never links
        _lead("h", "", "+912", 12.0, 72.0),
    ]
    df = spark.createDataFrame(leads, "place_id string, name string, phone_clean string, latitude double, longitude double")
    got = {r["place_id"]: (r["cluster_id"], r["cluster_size"]) for r in D.duplicate_listing_clusters(df).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "e": ("e", 3), "f": ("e", 3), "g": ("e", 3)}


def test_leads_at_one_spot_get_one_link_each(spark):
    # Made-up leads of one name: 300 at one spot and 2 a few metres off.
    leads = [_lead(f"p{i:03d}", "Tea Hub", None, 17.0, 78.0 + 0.0001 * max(i - 299, 0)) for i in range(302)]
    df = spark.createDataFrame(leads, "place_id string, name string, phone_clean string, latitude double, longitude double")
    assert D.link_listings(df).count() == 299 + 3
    clusters = D.duplicate_listing_clusters(df)
    assert {(r["cluster_id"], r["cluster_size"]) for r in clusters.collect()} == {("p000", 302)} and clusters.count() == 302


def test_gap_seeds_are_the_centres_of_listed_areas(spark):
    leads = spark.createDataFrame(
        [("a", False, 1.0, 2.0), ("a", False, 1.0, 2.0), ("a", True, 1.5, 2.0), (None, False, 3.0, 4.0),
         ("", False, None, 4.0), ("b", True, 5.0, 6.0)],
        "area string, has_phone boolean, search_lat double, search_lng double")
    seeds = marts.gap_seeds(leads, marts.coverage_gaps(leads), rings=2)
    assert sorted(map(tuple, seeds.collect())) == [("", 3.0, 4.0, 2), ("a", 1.0, 2.0, 2), ("a", 1.5, 2.0, 2)]
    assert grid.cover_seeds(seeds).count() > 0


def test_connected_components_long_chain(spark):
    n = 40
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(n)], "src string, dst string")
    comps = D.connected_components(edges).collect()
    assert {r["component"] for r in comps} == {"n000"} and len(comps) == n + 1


def test_empty_call_list_ranks_and_exports_header_only(spark, tmp_path):
    from canvass.operators import leads as L
    empty_leads = spark.createDataFrame([], ", ".join(
        f"{c} {t}" for c, t in [("place_id", "string"), ("name", "string"), ("area", "string"),
                                 ("city", "string"), ("business_type", "string"), ("phone_clean", "string"),
                                 ("rating", "double"), ("review_count", "bigint"), ("priority_tier", "string"),
                                 ("website", "string"), ("google_maps_url", "string"), ("has_phone", "boolean")]))
    calls = L.call_list(empty_leads)
    assert calls.count() == 0
    path = export_csv(calls, str(tmp_path), dt.date(2027, 1, 2), sort_by="rank")
    rows = list(csv.reader(open(path.replace("file:", ""), encoding="utf-8", newline="")))
    assert rows == [["name", "area", "city", "business_type", "phone", "rating", "review_count",
                     "priority_tier", "website", "google_maps_url"]]


def test_export_without_partitions_writes_header(spark, tmp_path):
    df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "name string, phone string")
    path = export_csv(df, str(tmp_path), dt.date(2027, 1, 3))
    assert open(path.replace("file:", ""), encoding="utf-8", newline="").read() == "name,phone\r\n"


def test_load_volume_anomaly_matches_python(spark):
    import statistics
    from canvass.operators import anomaly
    # Made-up daily load sizes with one spike and, later, one drop.
    sizes = [100, 104, 98, 101, 99, 103, 97, 102, 400, 100, 99, 5, 101]
    days = [dt.datetime(2026, 1, 1) + dt.timedelta(days=i) for i in range(len(sizes))]
    vols = spark.createDataFrame(list(zip(days, sizes)), "ingested_at timestamp_ntz, rows bigint")
    got = {r["ingested_at"]: r for r in anomaly.score_loads(vols, history=28, min_history=5).collect()}
    for i, day in enumerate(days):
        prev = sizes[max(0, i - 28):i]
        score = None
        if prev:
            med = statistics.median(prev)
            mad = statistics.median([abs(x - med) for x in prev])
            assert got[day]["baseline_median"] == med and got[day]["baseline_mad"] == mad
            score = 0.6745 * (sizes[i] - med) / max(mad, 0.02 * med, 1)
        r = got[day]
        assert (r["score"] is None) == (score is None) and (score is None or abs(r["score"] - score) < 1e-9)
        flag = "normal"
        if score is not None and len(prev) >= 5 and abs(score) >= 3.5:
            flag = "spike" if score > 0 else "drop"
        assert r["flag"] == flag
    assert got[days[8]]["flag"] == "spike" and got[days[11]]["flag"] == "drop"
    assert [d for d in days if got[d]["flag"] != "normal"] == [days[8], days[11]]


def test_change_after_constant_loads_is_flagged(spark):
    from canvass.operators import anomaly
    # Made-up daily load sizes: ten alike, then one far larger, one slightly larger.
    sizes = [100] * 10 + [100_000, 101]
    rows = [(dt.datetime(2026, 1, 1) + dt.timedelta(days=i), n) for i, n in enumerate(sizes)]
    scored = anomaly.score_loads(spark.createDataFrame(rows, "ingested_at timestamp_ntz, rows bigint"))
    flags = [r["flag"] for r in scored.orderBy("ingested_at").collect()]
    assert flags == ["normal"] * 10 + ["spike", "normal"]
