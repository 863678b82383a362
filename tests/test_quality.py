"""Every check type has a passing and a failing case; the gate reports before raising."""

import datetime as dt

import pytest

from canvass.operators import quality as Q
from tests.builders import T0, doc, landed


def _results(df):
    return {r["check"]: (r["value"], r["outcome"]) for r in df.collect()}


def test_missing_and_duplicates_count_values_not_rows(spark):
    df = spark.createDataFrame([("A",), ("A",), ("A",), ("B",), (None,), (None,)], "place_id string")
    res = _results(Q.run_checks(df, "t", [Q.missing("place_id"), Q.duplicates("place_id")]))
    assert res == {"missing_place_id": (2.0, "fail"), "duplicate_place_id": (1.0, "fail")}


def test_area_rules(spark):
    df = spark.createDataFrame([("Main",), ("India",), ("ab",), ("",), (None,), ("Ameerpet",), ("road",)],
                               "area string")
    res = _results(Q.run_checks(df, "stg_places", Q.staging_suite()[2:]))
    assert res["missing_area"] == (1.0, "fail")
    assert res["blocked_area"] == (2.0, "fail")
    assert res["short_area"] == (2.0, "fail")


def test_allowed_range_and_pattern(spark):
    rows = [("OPERATIONAL", 4.0, "+919000000000")] * 19 + [("CLOSED_PERMANENTLY", 5.5, "+9118001230001")]
    df = spark.createDataFrame(rows, "business_status string, rating double, phone_clean string")
    res = _results(Q.run_checks(df, "leads", [
        Q.allowed_values("business_status", Q.ALLOWED_STATUSES, "invalid_status"),
        Q.value_range("rating", 0, 5, "rating_range"),
        Q.pattern_share("phone_clean", Q.PHONE_PATTERN, 5.0, "phone_format_pct")]))
    assert res["invalid_status"] == (1.0, "fail")
    assert res["rating_range"] == (1.0, "fail")
    assert res["phone_format_pct"] == (5.0, "fail")       # exactly 5% is not under 5%


def test_null_values_are_never_invalid(spark):
    df = spark.createDataFrame([(None, None, None)] * 3, "business_status string, rating double, phone_clean string")
    res = _results(Q.run_checks(df, "leads", Q.leads_suite()[6:]))
    assert res["invalid_status"] == (0.0, "pass") and res["rating_range"] == (0.0, "pass")
    assert res["phone_format_pct"] == (0.0, "pass")


def test_pattern_share_on_empty_table_fails(spark):
    df = spark.createDataFrame([], "phone_clean string")
    res = _results(Q.run_checks(df, "leads", [Q.row_count(), Q.pattern_share("phone_clean", Q.PHONE_PATTERN, 5.0, "p")]))
    assert res["row_count"] == (0.0, "fail") and res["p"] == (None, "fail")


def test_freshness_exactly_one_day_fails(spark):
    raw = landed(spark, [(doc(), T0)])
    res = _results(Q.validate_raw(raw, T0 + dt.timedelta(hours=24)))
    assert res["freshness"] == (24.0, "fail")
    res = _results(Q.validate_raw(raw, T0 + dt.timedelta(hours=12)))
    assert res["freshness"] == (12.0, "pass")


def test_freshness_without_times(spark):
    raw = landed(spark, [(doc(), None)])
    res = _results(Q.validate_raw(raw, T0))
    assert res["freshness"] == (None, "fail") and res["missing_ingested_at"] == (1.0, "fail")
    graded = Q.source_freshness(raw, T0).first()
    assert graded["status"] == "error" and graded["age_hours"] is None


@pytest.mark.parametrize("hours,status", [(12, "pass"), (36, "warn"), (60, "error"), (48, "error")])
def test_source_freshness_grades(spark, hours, status):
    raw = landed(spark, [(doc(), T0)])
    assert Q.source_freshness(raw, T0 + dt.timedelta(hours=hours)).first()["status"] == status


def test_enforce_reports_all_then_raises(spark, caplog):
    df = spark.createDataFrame([("A",), ("A",)], "place_id string")
    results = Q.run_checks(df, "t", [Q.row_count(), Q.duplicates("place_id"), Q.missing("place_id")])
    with caplog.at_level("INFO"), pytest.raises(Q.QualityGateError) as err:
        Q.enforce(results)
    assert [c for c, _ in err.value.failures] == ["duplicate_place_id"]
    assert sum("row_count" in m or "missing_place_id" in m for m in caplog.messages) == 2


def test_not_null_violations_repeat_per_rule(spark):
    raw = landed(spark, [(None, None), (None, T0), (doc(pid=None), T0)])
    rules = sorted(r["rule"] for r in Q.not_null_violations(raw).collect())
    assert rules == ["ingested_at", "raw_data", "raw_data"]


def test_hours_ignore_the_session_time_zone(spark):
    # Two wall-clock values on either side of a daylight-saving change in New York.
    raw = landed(spark, [(doc(), dt.datetime(2026, 3, 7, 12, 0, 0, 250000))])
    now = dt.datetime(2026, 3, 9, 12, 0, 0, 250000)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert Q.source_freshness(raw, now).first()["age_hours"] == 48.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
