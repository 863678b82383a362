"""Nearest points, filled areas, repaired tables, extended grids and reply formats."""

import datetime as dt
import json
import random

import pytest

from canvass import jobs
from canvass.operators import areas
from canvass.operators import grid as G
from canvass.operators import history as H
from canvass.operators import quality as Q
from canvass.operators import staging as S
from canvass.session import state_dir
from canvass.sources import archive as A
from canvass.sources import tables as T
from canvass.sources.snapshots import SnapshotTable
from tests.builders import T0, doc, landed, listing
from tests.helpers import normalise, scale_dir


def test_areas_come_from_the_nearest_place(spark):
    good, bad = "1 A St, X, {}, Hyderabad, TS 500016, India", "Lane, India"
    rows = [doc("a", address=good.format("Ameerpet"), lat=17.0), doc("b", address=good.format("Begumpet"), lat=18.0),
            doc("c", address=bad, lat=17.1), doc("d", address=None, lat=17.9), doc("e", address=bad, lat=None, location=None),
            doc("f", address=good.format("Road"), lat=17.2)]
    places = S.stage_places(landed(spark, [(d, T0) for d in rows]))
    filled, report = areas.fill_missing_areas(places)
    got = {r["place_id"]: (r["new_area"], r["city"], r["source_place_id"]) for r in report.collect()}
    assert {k: got[k] for k in "cde"} == {"c": ("Ameerpet", "Hyderabad", "a"), "d": ("Begumpet", "Hyderabad", "b"), "e": (None, "", None)}
    assert {r["place_id"]: r["area"] for r in filled.collect()} | {"f": "X"} == {
        "a": "Ameerpet", "b": "Begumpet", "c": "Ameerpet", "d": "Begumpet", "e": "", "f": "X"}


def test_filled_places_have_fewer_failures(spark):
    folder = scale_dir("odd")
    jobs.fill_missing_areas(spark, folder)
    places = SnapshotTable(spark, state_dir(spark, "filled_places", folder)).read()
    values = {r["check"]: r["value"] for r in Q.validate_staging(places).collect()}
    lost = places.where("latitude IS NULL OR longitude IS NULL OR place_id IS NULL").count()
    assert places.count() == jobs.latest_per_key(spark, folder).count()
    assert sum(values[c] for c in areas.AREA_CHECKS) <= 2 * lost


def test_undone_loads_stay_undone(spark):
    raw = landed(spark, [(doc("a", reviews=1), T0), (doc("a", reviews=2), T0 + dt.timedelta(days=1)), (doc("b"), T0 + dt.timedelta(days=1)),
                         (doc("c"), T0 + dt.timedelta(days=1)), (doc("c"), T0 + dt.timedelta(days=2))])
    period = T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    after, changes = H.undo_loads(raw, *period)
    assert sorted((r["place_id"], r["change"], r["restored_at"]) for r in changes.collect()) == [("a", "restored", T0), ("b", "removed", None)]
    assert sorted(r["place_id"] for r in after.collect()) == ["a", "c"]
    assert H.undo_loads(after.select("raw_data", "ingested_at"), *period)[1].count() == 0


def test_repaired_table_needs_no_repair(spark):
    archived = spark.createDataFrame([("a", "new", "p1", T0), ("b", "same", "p2", T0), ("c", "late", "p3", T0 + dt.timedelta(days=1))],
                                     "place_id string, raw_data string, path string, written_at timestamp_ntz")
    table = spark.createDataFrame([("b", "old", T0), ("c", "old", T0), (None, "x", T0)], "place_id string, raw_data string, ingested_at timestamp_ntz")
    late = H.outdated_places(table, archived)
    assert sorted((r["place_id"], r["problem"]) for r in late.collect()) == [("a", "missing"), ("c", "outdated")]
    merged = H.merge_load(table, late.selectExpr("place_id", "raw_data", "timestamp_ntz'2027-01-01' AS ingested_at"))
    assert {r["place_id"]: r["raw_data"] for r in merged.collect()} == {"a": "new", "b": "old", "c": "late", None: "x"}
    assert H.outdated_places(merged, archived).count() == 0


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_extended_grid(spark, data):
    folder = scale_dir(data)
    regions, seeds, grid = (read(spark, folder) for read in (T.survey_areas, T.search_seeds, T.grid_cells))
    covered = {r["cell_id"] for r in G.assign_cells(grid.drop("cell_id"), "lat", "lng").collect()}
    want = {}
    for r in G.cover_polygon(regions).collect():
        want.setdefault(r["cell_id"], [0, 0])[0] += 1
    for r in G.cover_seeds(seeds).collect():
        want.setdefault(r["cell_id"], [0, 0])[1] = r["n_seeds"]
    added = jobs.extend_grid(spark, folder)
    assert {r["cell_id"]: [r["n_areas"], r["n_seeds"]] for r in added.collect()} == {c: n for c, n in want.items() if c not in covered}
    work_list = SnapshotTable(spark, state_dir(spark, "work_list", folder)).read()
    assert work_list.count() == grid.count() + added.count()
    assert G.extend_grid(regions, seeds, work_list).count() == 0


def plain_fields(files):
    kinds = {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}
    found = {}

    def walk(value, within, day):
        for key, inner in value.items():
            entry = found.setdefault((within + key, kinds.get(type(inner), "number")), [0, day, day])
            entry[:] = entry[0] + 1, min(entry[1], day), max(entry[2], day)
            if isinstance(inner, dict):
                walk(inner, f"{within}{key}.", day)

    for _, day, body in sorted(files):
        try:
            replies = json.loads(body)
        except ValueError:
            continue
        for element in replies if isinstance(replies, list) else []:
            if isinstance(element, dict):
                walk(element, "", day)
    return normalise((*key, *value) for key, value in found.items())


def test_reply_fields(spark):
    odd = [{"a": {"b": {"c": None, "d": [{"e": 1}]}}, "x": 1.5}, 3, "text", [{"y": 1}], {"a": 1, "x": 10**30, "B": True}, {}]
    files = [("raw/1", "c", "t", T0, json.dumps(odd)), ("raw/1", "c", "t", T0, json.dumps(odd)),
             ("raw/2", "c", "t", T0 + dt.timedelta(days=1), json.dumps([{"a": {}, "new": ""}])), ("raw/3", "c", "t", T0, "[{")]
    got = A.reply_fields(listing(spark, files))
    assert normalise(got.collect()) == plain_fields({(p, w.date(), b) for p, _, _, w, b in files})


def test_reply_format_of_the_archive(spark):
    folder = scale_dir("odd")
    files = {(r["path"], r["run_date"], r["body"]) for r in T.archive_listing(spark, folder).collect()}
    assert normalise(jobs.reply_format_changes(spark, folder).collect()) == plain_fields(files)
