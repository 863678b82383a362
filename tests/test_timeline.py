"""Leads over time and skippable searches against plain step-by-step versions."""

import datetime as dt
import json
import random

import pytest

from canvass import jobs
from canvass.operators import cover, timeline
from canvass.operators import history as H
from canvass.operators import leads as L
from canvass.sources import tables as T
from tests.builders import T0, doc, landed, listing
from tests.helpers import normalise, scale_dir


@pytest.fixture(scope="module")
def loads(spark):
    """Made-up loads: places come again with other values, close, lose their phone or tie."""
    draw = random.Random(9)
    rows = []
    for day in range(11):
        for _ in range(25):
            pid = None if draw.random() < 0.05 else f"P{draw.randrange(40)}"
            at = T0 + dt.timedelta(days=2 * day, hours=draw.choice([0, 0, 5]))
            rows.append((doc(pid, rating=draw.choice([None, 3.0, 4.1, 4.5]), reviews=draw.choice([5, 40, 400, 900]),
                             phone=draw.choice([None, "+91 1800 111", "+91 90000 00001", "+91 90000 00002"]),
                             status=draw.choice(["OPERATIONAL"] * 4 + ["PERMANENTLY_CLOSED", None])), at))
    return landed(spark, rows + rows[:30] + [(doc("P1"), None), (None, T0)])


def plain_days(raw):
    """Each load day with its last load and the leads as they stood then."""
    last = {}
    for r in raw.where("ingested_at IS NOT NULL").select("ingested_at").distinct().collect():
        day = r["ingested_at"].date()
        last[day] = max(last.get(day, r["ingested_at"]), r["ingested_at"])
    return [(day, at, H.leads_as_of(raw, at)) for day, at in sorted(last.items())]


def plain_call_plan(raw, per_day):
    offered, plan = set(), []
    for day, _, leads in plain_days(raw):
        best = [r for r in leads.where("has_phone AND place_id IS NOT NULL").orderBy(*L.call_order()).collect()
                if r["place_id"] not in offered][:per_day]
        offered |= {r["place_id"] for r in best}
        plan += [(day, i, r["place_id"], r["name"], r["phone_clean"], r["priority_tier"], r["rating"], r["review_count"])
                 for i, r in enumerate(best, 1)]
    return plan


@pytest.mark.parametrize("per_day", [1, 3, 50])
def test_call_plan_equals_day_by_day(loads, per_day):
    assert normalise(timeline.daily_call_plan(loads, per_day).collect()) == normalise(plain_call_plan(loads, per_day))


def test_coverage_history_equals_day_by_day(loads):
    want = []
    for day, at, leads in plain_days(loads):
        rows = leads.collect()
        tiers = [r["priority_tier"] for r in rows]
        want.append((day, at, len(rows), sum(r["has_phone"] for r in rows), *map(tiers.count, L.TIERS),
                     sum(r["ingested_at"].date() == day for r in rows)))
    assert normalise(timeline.coverage_history(loads).collect()) == normalise(want)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_jobs_over_time(spark, data):
    folder = scale_dir(data)
    raw = T.landed_places(spark, folder)
    assert normalise(jobs.daily_call_plan(spark, folder).collect()) == normalise(plain_call_plan(raw, 6))
    assert jobs.coverage_history(spark, folder).count() == len(timeline.load_days(raw))


def test_no_loads(spark):
    empty = landed(spark, [])
    assert timeline.daily_call_plan(empty).count() == timeline.coverage_history(empty).count() == 0


# -- skippable searches -----------------------------------------------------------------

def plain_cover(searches):
    """``{search: places}`` gone through in order."""
    kept = dict(searches)
    for search in sorted(searches, key=lambda s: (len(searches[s]), s)):
        if all(any(place in found for other, found in kept.items() if other != search) for place in searches[search]):
            del kept[search]
    return kept


@pytest.mark.parametrize("seed", range(4))
def test_cover_equals_one_by_one(spark, seed):
    draw = random.Random(seed)
    places = draw.choice([6, 30, 80])
    searches, files = {}, []
    for i in range(40):
        key = (f"c{draw.randrange(25)}", draw.choice(["restaurant", "hostel"]))
        found = [f"P{(i * 2 + draw.randrange(5)) % places}" for _ in range(draw.randrange(6))]
        searches.setdefault(key, set()).update(found)
        body = json.dumps([doc(p) for p in found] + [{"displayName": {"text": "no id"}}])
        files += [(f"raw/{i}", *key, T0, body)] * draw.choice([1, 2])
    files += [("raw/bad", "c99", "hostel", T0, "[{"), ("raw/other", "c0", "cafe", T0, json.dumps([doc("P0")]))]
    got = {(r["cell_id"], r["business_type"]): r for r in cover.skippable_searches(listing(spark, files)).collect()}
    kept = plain_cover(searches)
    assert {k: (r["places"], r["skip"]) for k, r in got.items()} == {
        k: (len(found), k not in kept) for k, found in searches.items()}


def test_long_chains_of_searches(spark):
    # Each search shares a place with the next, so one decision leads to another.
    members = spark.createDataFrame([(i + j, i) for i in range(12) for j in (0, 1)], "search bigint, place bigint")
    got = {r["search"]: r["needed"] for r in cover.greedy_cover(members).collect()}
    assert got == {i: i % 2 == 1 for i in range(13)}
