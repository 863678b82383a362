"""Generated inputs checked against direct Python statements of each rule."""

import math
import re
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from canvass.functions import text
from canvass.functions.numeric import mean_half_up, ratio_half_up

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up address fragments: descriptors, spaces, digits and commas in odd places.
PIECES = st.sampled_from(["Road", "road", " Road", "Main", "Line", "Ameerpet", " Area 5 ", "", " ", "Plot 1234567",
                          "Telangana 500016", " Andhra Pradesh 520001", "India", "Cross", "x", "12", "Extension"])
ADDRESS = st.lists(PIECES, min_size=0, max_size=8).map(lambda parts: ",".join(parts))


def _part(addr, k):
    parts = addr.split(",")
    return parts[-k] if k <= len(parts) else ""


def _py_rules(addr):
    area = _part(addr, 4).strip(" ")
    if area in text.STREET_DESCRIPTORS:
        area = _part(addr, 5).strip(" ")
    state = _part(addr, 2).split(" ")[0].strip(" ")
    full = re.sub(r" [0-9]{6}\Z", "", _part(addr, 2).strip(" ")).strip(" ")
    pin = re.search(r"[0-9]{6}", addr)
    return area, _part(addr, 3).strip(" "), state, full, pin.group(0) if pin else None


@SETTINGS
@given(st.lists(ADDRESS, min_size=1, max_size=60))
def test_address_rules_match_python(spark, addresses):
    df = spark.createDataFrame([(a,) for a in addresses], "address string")
    a = F.col("address")
    got = df.select("address", text.area_of(a).alias("area"), text.city_of(a).alias("city"),
                    text.state_of(a).alias("state"), text.full_state_of(a).alias("full"),
                    text.pincode_of(a).alias("pin")).collect()
    for r in got:
        assert (r["area"], r["city"], r["state"], r["full"], r["pin"]) == _py_rules(r["address"]), r["address"]


# Made-up phone numbers, including toll-free prefixes, hyphens and stray characters.
PHONE = st.lists(st.sampled_from(["+91", " ", "9", "1800", "1860", "-", "40", "0", "12345", "\n", "+"]),
                 min_size=0, max_size=7).map("".join)


@SETTINGS
@given(st.lists(PHONE, min_size=1, max_size=60))
def test_phone_rules_match_python(spark, phones):
    df = spark.createDataFrame([(p,) for p in phones], "phone string")
    pc = text.clean_phone(F.col("phone"))
    got = df.select("phone", pc.alias("clean"), text.callable_phone(pc).alias("callable"),
                    text.well_formed_phone(pc).alias("ok")).collect()
    for r in got:
        clean = r["phone"].replace(" ", "")
        local = clean.replace("+91", "")
        assert r["clean"] == clean
        assert r["callable"] == (not (local.startswith("1800") or local.startswith("1860")))
        assert r["ok"] == bool(re.fullmatch(r"\+91[0-9]{10}", clean))


def _half_up(q: Fraction, places: int) -> float:
    scaled = q * 10 ** places
    return math.floor(scaled + Fraction(1, 2)) / 10 ** places


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(1, 10**12)), min_size=1, max_size=60))
def test_ratio_rounding_is_exact_half_up(spark, pairs):
    pairs = [(min(n, d), d) for n, d in pairs]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = df.select("n", "d", ratio_half_up(F.col("n"), F.col("d")).alias("pct")).collect()
    for r in got:
        assert r["pct"] == _half_up(Fraction(100 * r["n"], r["d"]), 1)


@SETTINGS
@given(st.lists(st.lists(st.integers(10, 50), min_size=1, max_size=9), min_size=1, max_size=30))
def test_mean_rating_is_exact_half_up(spark, groups):
    rows = [(g, x / 10.0) for g, vals in enumerate(groups) for x in vals]
    df = spark.createDataFrame(rows, "g int, rating double")
    from canvass.functions.numeric import RATING_UNITS, rating_units
    agg = df.groupBy("g").agg(F.sum(rating_units(F.col("rating"))).alias("s"), F.count("rating").alias("n"))
    got = {r["g"]: r["m"] for r in agg.select("g", mean_half_up(F.col("s"), F.col("n"), RATING_UNITS, 2)
                                                  .alias("m")).collect()}
    for g, vals in enumerate(groups):
        assert got[g] == _half_up(Fraction(sum(vals), 10 * len(vals)), 2)


def test_partitioning_never_changes_results(spark, sf_dir):
    from canvass import jobs
    from tests.helpers import spark_rows
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7", "32"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([spark_rows(getattr(jobs, q)(spark, sf_dir))[1]
                            for q in ("build_leads", "call_list", "nearby_search", "dedupe_by_key")])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1] == results[2]
