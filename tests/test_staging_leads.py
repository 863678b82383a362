"""Address, phone, tier and status rules, and the lead-building order."""

import datetime as dt

import pytest

from canvass.operators import leads as L
from canvass.operators import marts as M
from canvass.operators import staging as S
from tests.builders import T0, doc, landed

# Made-up addresses, phones and ratings covering each parsing rule.
ADDRESSES = [
    ("12 Market St, Ameerpet, Hyderabad, Telangana 500016, India", "Ameerpet", "Hyderabad", "", "500016"),
    ("4, Begumpet, Road, Hyderabad, Telangana 500016, India", "Begumpet", "Hyderabad", "", "500016"),
    ("4, Begumpet, road, Hyderabad, Telangana 500016, India", "road", "Hyderabad", "", "500016"),
    ("4, Main, Road, Hyderabad, Telangana 500016, India", "Main", "Hyderabad", "", "500016"),
    ("Hyderabad, Telangana 500016, India", "", "Hyderabad", "", "500016"),
    ("Plot 1234567, Ameerpet, Hyderabad, Telangana 500016, India", "Ameerpet", "Hyderabad", "", "123456"),
    ("1,Benz Circle,Vijayawada,Andhra Pradesh,India", "Benz Circle", "Vijayawada", "Andhra", None),
    (None, None, None, None, None),
]


def test_address_rules(spark):
    raw = landed(spark, [(doc(pid=f"P{i}", address=a[0]), T0) for i, a in enumerate(ADDRESSES)])
    got = {r["place_id"]: r for r in S.stage_places(raw).collect()}
    for i, (addr, area, city, state, pin) in enumerate(ADDRESSES):
        r = got[f"P{i}"]
        assert (r["area"], r["city"], r["state"], r["pincode"]) == (area, city, state, pin), addr


def test_full_state_option_in_staging(spark):
    raw = landed(spark, [(doc(pid="a", address="1, X, Y, Andhra Pradesh 520001, India"), T0)])
    assert S.stage_places(raw).first()["state"] == ""
    assert S.stage_places(raw, full_state=True).first()["state"] == "Andhra Pradesh"


def test_full_state_keeps_multi_word_names(spark):
    raw = landed(spark, [(doc(pid="a", address="1, X, Vijayawada, Andhra Pradesh 520001, India"), T0),
                         (doc(pid="b", address="1,Benz Circle,Vijayawada,Andhra Pradesh,India"), T0)])
    got = {r["address"]: r["state"] for r in S.address_full_states(raw).collect()}
    assert set(got.values()) == {"Andhra Pradesh"}


PHONES = [
    ("+91 90000 00042", "+919000000042", True, True),
    ("+91 1800 123 0001", "+9118001230001", False, False),
    ("+91 1860 500 0002", "+9118605000002", False, False),
    ("+91 1800 123 456", "+911800123456", False, True),
    ("+91 40-0000-0000", "+9140-0000-0000", True, False),
    ("", "", True, False),
    ("+91 90000 00042\n", "+919000000042\n", True, False),
]


def test_phone_rules(spark):
    raw = landed(spark, [(doc(pid=f"P{i}", phone=p[0]), T0) for i, p in enumerate(PHONES)])
    got = {r["phone"]: r for r in S.phone_checks(raw).collect()}
    for phone, clean, callable_, well_formed in PHONES:
        r = got[phone]
        assert (r["phone_clean"], r["has_phone"], r["well_formed"]) == (clean, callable_, well_formed), phone


TIERS = [((4.2, 300), "HIGH"), ((5.0, 900), "HIGH"), ((4.2, 299), "MEDIUM"), ((4.1, 300), "MEDIUM"),
         ((4.0, 10), "MEDIUM"), ((3.5, 50), "MEDIUM"), ((5.0, 9), "LOW"), ((3.9, 49), "LOW"),
         ((3.4, 900), "LOW"), ((None, 900), "LOW"), ((4.8, None), "LOW")]


def test_priority_tiers(spark):
    raw = landed(spark, [(doc(pid=f"P{i}", rating=r, reviews=n), T0) for i, ((r, n), _) in enumerate(TIERS)])
    got = {(r["rating"], r["review_count"]): r["priority_tier"] for r in L.tier_pairs(raw).collect()}
    for pair, tier in TIERS:
        assert got[pair] == tier, pair


def test_status_filter_and_newest_row_first(spark):
    later = T0 + dt.timedelta(days=1)
    raw = landed(spark, [
        (doc(pid="op", status="OPERATIONAL"), T0),
        (doc(pid="tmp", status="CLOSED_TEMPORARILY"), T0),
        (doc(pid="cp", status="CLOSED_PERMANENTLY"), T0),
        (doc(pid="pc", status="PERMANENTLY_CLOSED"), T0),
        (doc(pid="none", status=None), T0),
        (doc(pid="flip", status="OPERATIONAL"), T0),
        (doc(pid="flip", status="PERMANENTLY_CLOSED"), later),
    ])
    ids = {r["place_id"] for r in L.build_leads(S.stage_with_raw(raw)).collect()}
    assert ids == {"op", "tmp", "cp"}
    kept = {r["place_id"] for r in L.build_leads(S.stage_with_raw(raw), keep_unknown=True).collect()}
    assert "none" in kept
    both = {r["place_id"] for r in L.build_leads(
        S.stage_with_raw(raw), closed_statuses=("PERMANENTLY_CLOSED", "CLOSED_PERMANENTLY")).collect()}
    assert "cp" not in both


def test_latest_per_key_ties_and_null_group(spark):
    raw = landed(spark, [
        (doc(pid="a", reviews=5), T0),
        (doc(pid="a", reviews=6), T0),                      # same load, larger text loses
        (doc(pid="a", reviews=1), T0 - dt.timedelta(days=1)),
        (doc(pid=None, reviews=7), T0),
        (doc(pid=None, reviews=8), None),                   # a NULL time counts as newest
    ])
    rows = {r["place_id"]: r for r in L.latest_per_key(S.stage_with_raw(raw), columns=S.STAGED_COLUMNS).collect()}
    assert rows["a"]["review_count"] == 5
    assert rows[None]["review_count"] == 8


def test_call_list_order_nulls_first(spark):
    raw = landed(spark, [
        (doc(pid="low3", rating=3.0, reviews=5), T0),
        (doc(pid="lownull", rating=None, reviews=5), T0),
        (doc(pid="high", rating=4.5, reviews=400), T0),
        (doc(pid="med", rating=4.0, reviews=20), T0),
        (doc(pid="toll", rating=5.0, reviews=999, phone="+91 1800 000 0000"), T0),
    ])
    calls = L.call_list(L.build_leads(S.stage_with_raw(raw))).orderBy("rank").collect()
    assert [r["rank"] for r in calls] == [1, 2, 3, 4]
    names_by_rank = [(r["priority_tier"], r["rating"]) for r in calls]
    assert names_by_rank == [("HIGH", 4.5), ("MEDIUM", 4.0), ("LOW", None), ("LOW", 3.0)]


def test_area_mart_exact_rounding(spark):
    rows = [(doc(pid=f"P{i}", phone=("+91 90000 0%04d" % i) if i < 23 else None,
                 rating=None, reviews=None), T0) for i in range(80)]
    raw = landed(spark, rows)
    mart = M.leads_by_area(L.build_leads(S.stage_with_raw(raw))).collect()
    assert len(mart) == 1 and mart[0]["phone_coverage_pct"] == 28.8
    assert mart[0]["avg_rating"] is None and mart[0]["avg_review_count"] is None


def test_mean_rating_rounds_half_up(spark):
    raw = landed(spark, [(doc(pid="a", rating=4.01), T0), (doc(pid="b", rating=4.02), T0)])
    mart = M.lead_totals(L.build_leads(S.stage_with_raw(raw))).first()
    assert mart["avg_rating"] == 4.02          # 4.015 rounds up, not to even


def test_marts_on_empty_leads(spark):
    raw = landed(spark, [(doc(pid="x", status="PERMANENTLY_CLOSED"), T0)])
    leads = L.build_leads(S.stage_with_raw(raw))
    cov = M.coverage_stats(leads).first()
    assert cov["total_leads"] == 0 and cov["phone_coverage_pct"] is None
    assert cov["leads_by_business_type"] == {}
    cal = M.tier_calibration(leads).collect()
    assert all(r["rating_pct"] is None and r["reviews_pct"] is None for r in cal)


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_global_rank_matches_row_number(spark, partitions):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from canvass.operators.ranking import global_rank
    df = spark.range(0, 500).select((F.col("id") * 7919 % 101).alias("v"), F.col("id").alias("k"))
    order = [F.col("v").desc(), F.col("k").asc()]
    got = {(r["k"], r["rank"]) for r in global_rank(df, order, "rank", partitions).collect()}
    want = {(r["k"], r["rn"]) for r in df.select("k", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert got == want
