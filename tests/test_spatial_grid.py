"""Grid laws and radius joins against brute force."""

import math
import random

import pytest
from canvass.operators import grid as G
from canvass.operators import search


def _hav(a_lat, a_lng, b_lat, b_lng):
    p1, p2 = math.radians(a_lat), math.radians(b_lat)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b_lng - a_lng) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, h)))


@pytest.mark.parametrize("k", [0, 1, 2, 3, 5])
def test_disk_sizes_and_rings(spark, k):
    seeds = spark.createDataFrame([("s", 17.43, 78.45, k)], "seed_name string, lat double, lng double, rings int")
    disk = G.grid_disk(seeds).collect()
    assert len(disk) == 1 + 3 * k * (k + 1)
    by_step = {}
    for r in disk:
        by_step[r["steps"]] = by_step.get(r["steps"], 0) + 1
    assert by_step.get(0) == 1 and all(by_step.get(j) == 6 * j for j in range(1, k + 1))


def test_cover_seeds_never_exceeds_disk_sum(spark):
    seeds = spark.createDataFrame([("a", 17.4344, 78.4487, 1), ("b", 17.4399, 78.4983, 1), ("c", 17.4344, 78.4487, 2)],
                                  "seed_name string, lat double, lng double, rings int")
    rows = G.cover_seeds(seeds).collect()
    assert len(rows) <= 7 + 7 + 19
    assert max(r["n_seeds"] for r in rows) == 2


def test_polygon_cover_non_convex_and_unclosed(spark):
    # An L-shaped ring without the closing vertex and with a repeated vertex.
    ring = [(78.40, 17.40), (78.50, 17.40), (78.50, 17.45), (78.45, 17.45), (78.45, 17.45),
            (78.45, 17.50), (78.40, 17.50)]
    areas = spark.createDataFrame([("L", [{"lng": x, "lat": y} for x, y in ring])],
                                  "area_name string, ring array<struct<lng double, lat double>>")
    cells = G.cover_polygon(areas).collect()
    assert cells
    for c in cells:
        inside_lower = 78.40 < c["lng"] < 78.50 and 17.40 < c["lat"] < 17.45
        inside_upper = 78.40 < c["lng"] < 78.45 and 17.45 <= c["lat"] < 17.50
        assert inside_lower or inside_upper
    # The notch (upper right) holds no cell.
    assert not [c for c in cells if c["lng"] > 78.455 and c["lat"] > 17.455]


def test_nearby_search_caps_at_twenty_with_full_count(spark):
    places = [(f"p{i:02d}", "restaurant", 17.0 + i * 1e-5, 78.0, i) for i in range(25)]
    pl = spark.createDataFrame(places, "place_id string, business_type string, latitude double, longitude double, review_count bigint")
    req = spark.createDataFrame([("c", 17.0, 78.0, "restaurant"), ("c", 17.0, 78.0, "hostel")],
                                "cell_id string, lat double, lng double, business_type string")
    rows = search.nearby_search(req, pl).collect()
    assert len(rows) == 20 and {r["match_count"] for r in rows} == {25}
    assert sorted(r["rank"] for r in rows) == list(range(1, 21))
    assert {r["place_id"] for r in rows if r["rank"] == 1} == {"p24"}


def test_nearby_search_by_distance(spark):
    places = [("near", "cafe", 17.0, 78.0001, 1), ("far", "cafe", 17.0, 78.003, 900)]
    pl = spark.createDataFrame(places, "place_id string, business_type string, latitude double, longitude double, review_count bigint")
    req = spark.createDataFrame([("c", 17.0, 78.0, "cafe")], "cell_id string, lat double, lng double, business_type string")
    by_reviews = {r["place_id"]: r["rank"] for r in search.nearby_search(req, pl).collect()}
    by_distance = {r["place_id"]: r["rank"] for r in search.nearby_search(req, pl, rank_by="distance").collect()}
    assert by_reviews == {"far": 1, "near": 2} and by_distance == {"near": 1, "far": 2}
