"""Fill in areas that addresses do not name, from the nearest place that has one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.operators.quality import staging_suite
from canvass.operators.spatial import nearest_point
from canvass.session import durable

AREA_CHECKS = ("missing_area", "blocked_area", "short_area")


def usable_area() -> Column:
    """Whether a staged place's area passes the checks of the staging layer."""
    broken = [rule.broken() for rule in staging_suite() if rule.name in AREA_CHECKS]
    usable = F.lit(True)
    for b in broken:
        usable = usable & ~F.coalesce(b, F.lit(False))
    return usable


def fill_missing_areas(places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged ``places`` (one row per id) with usable areas, and what was filled in.

    A place without a usable area takes the one of the nearest place that has
    it, and also its city if its own is missing. The report names the place it
    comes from and the distance; these and the new area are null if a place has
    no coordinates or no place has an area.
    """
    known = durable(places.where(F.col("place_id").isNotNull()))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    gaps = known.where(~usable_area())
    sources = known.where(usable_area() & located).select(
        F.col("place_id").alias("source_place_id"), F.col("area").alias("new_area"), F.col("city").alias("source_city"),
        "latitude", "longitude")
    nearest = durable(nearest_point(gaps.where(located).select("place_id", "latitude", "longitude"), sources, "place_id",
                                    "source_place_id", "latitude", "longitude", "latitude", "longitude"))
    city = F.when(F.coalesce("city", F.lit("")) == "", F.coalesce("source_city", "city")).otherwise(F.col("city"))
    report = durable(gaps.select("place_id", F.col("area").alias("old_area"), "city").join(nearest, "place_id", "left")
                     .join(sources.drop("latitude", "longitude"), "source_place_id", "left")
                     .select("place_id", "old_area", "new_area", city.alias("city"), "source_place_id", "distance_m"))
    filled = report.select("place_id", "new_area", F.col("city").alias("new_city"), F.lit(True).alias("gap"))
    joined = places.join(filled, "place_id", "left")
    values = {"area": F.coalesce("new_area", "area"), "city": F.when(F.col("gap"), F.col("new_city")).otherwise(F.col("city"))}
    return joined.select(*(values.get(c, F.col(c)).alias(c) for c in places.columns)), report
