"""Marts over the leads table: per area, global totals, per type, percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions.numeric import RATING_UNITS, mean_half_up, ratio_half_up, rating_units
from canvass.operators.ranking import global_rank

PERCENTILES = (0.25, 0.5, 0.6, 0.75, 0.9)


def _phone_counts():
    return [
        F.count(F.lit(1)).alias("total_leads"),
        F.count("phone_clean").alias("leads_with_phone"),
    ]


def leads_by_area(leads: DataFrame) -> DataFrame:
    """Per (area, business type): counts, phone coverage, mean rating and reviews.

    Phones count when present, toll-free included. Means skip NULLs and are
    rounded half up from exact integer sums.
    """
    g = leads.groupBy("area", "business_type").agg(
        *_phone_counts(),
        F.sum(rating_units(F.col("rating"))).alias("_rating_units"),
        F.count("rating").alias("_n_rating"),
        F.sum("review_count").alias("_reviews"),
        F.count("review_count").alias("_n_reviews"),
    )
    return g.select(
        "area", "business_type", "total_leads", "leads_with_phone",
        (F.col("total_leads") - F.col("leads_with_phone")).alias("leads_without_phone"),
        ratio_half_up(F.col("leads_with_phone"), F.col("total_leads")).alias("phone_coverage_pct"),
        mean_half_up(F.col("_rating_units"), F.col("_n_rating"), RATING_UNITS, 2).alias("avg_rating"),
        mean_half_up(F.col("_reviews"), F.col("_n_reviews")).cast("bigint").alias("avg_review_count"),
    )


def coverage_gaps(leads: DataFrame, min_callable_pct: float = 75.0) -> DataFrame:
    """Areas in which fewer than ``min_callable_pct`` percent of the leads can
    be called, with how many search centres their leads came from.

    These are the places to crawl again with other business types or smaller
    cells. NULL and empty areas are groups of their own. The unrounded share
    decides, so an area exactly at the threshold is no gap.
    """
    g = leads.groupBy("area").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if("has_phone").alias("callable_leads"),
        F.count_distinct("search_lat", "search_lng").alias("search_centres"))
    return g.where(F.col("callable_leads") * 100 < F.col("leads") * F.lit(float(min_callable_pct))).select(
        "area", "leads", "callable_leads",
        ratio_half_up(F.col("callable_leads"), F.col("leads")).alias("callable_pct"), "search_centres")


def gap_seeds(leads: DataFrame, gaps: DataFrame, rings: int = 1) -> DataFrame:
    """The search centres behind the leads of the areas in ``gaps``, as seeds for the next crawl.

    One row per area and centre: ``seed_name`` (the area, '' if NULL), ``lat``,
    ``lng`` and ``rings``, the cells to search around it.
    """
    centres = (leads.where(F.col("search_lat").isNotNull() & F.col("search_lng").isNotNull())
               .select("area", F.col("search_lat").alias("lat"), F.col("search_lng").alias("lng")).distinct())
    listed = gaps.select(F.col("area").alias("_gap"))
    return centres.join(listed, F.col("area").eqNullSafe(F.col("_gap")), "left_semi").select(
        F.coalesce("area", F.lit("")).alias("seed_name"), "lat", "lng", F.lit(rings).alias("rings")).distinct()


def lead_totals(leads: DataFrame) -> DataFrame:
    """One row of global statistics; coverage is NULL when there are no leads."""
    g = leads.agg(
        *_phone_counts(),
        F.sum(rating_units(F.col("rating"))).alias("_rating_units"),
        F.count("rating").alias("_n_rating"),
        F.count_distinct("area").alias("areas_covered"),
        F.count_distinct("business_type").alias("business_types_count"),
        F.max("ingested_at").alias("last_pipeline_run"),
    )
    return g.select(
        "total_leads", "leads_with_phone",
        (F.col("total_leads") - F.col("leads_with_phone")).alias("leads_without_phone"),
        ratio_half_up(F.col("leads_with_phone"), F.col("total_leads")).alias("phone_coverage_pct"),
        mean_half_up(F.col("_rating_units"), F.col("_n_rating"), RATING_UNITS, 2).alias("avg_rating"),
        "areas_covered", "business_types_count", "last_pipeline_run",
    )


def type_breakdown(leads: DataFrame) -> DataFrame:
    """One row: a map from each non-NULL business type to its lead count.

    The per-type counts are aggregated first (one row per type), so only a
    handful of rows are folded into the map.
    """
    per_type = (leads.where(F.col("business_type").isNotNull())
                .groupBy("business_type").agg(F.count(F.lit(1)).alias("n")))
    entries = F.array_sort(F.collect_list(F.struct("business_type", "n")))
    return per_type.agg(F.map_from_entries(entries).alias("leads_by_business_type"))


def coverage_stats(leads: DataFrame) -> DataFrame:
    """Global totals and the per-type map side by side in one row."""
    return lead_totals(leads).crossJoin(F.broadcast(type_breakdown(leads)))


def rank_areas(area_mart: DataFrame) -> DataFrame:
    """Area mart rows by lead count, largest first, with a 1-based position."""
    order = [F.col("total_leads").desc(), F.col("area").asc_nulls_last(),
             F.col("business_type").asc_nulls_last()]
    ranked = global_rank(area_mart.select("area", "business_type", "total_leads"), order, "position")
    return ranked.select("position", "area", "business_type", "total_leads")


def tier_calibration(leads: DataFrame, percentiles=PERCENTILES) -> DataFrame:
    """Exact percentiles (linear interpolation) of ratings and review counts.

    ``percentile`` keeps a count per distinct value, so its memory follows the
    number of distinct ratings and review counts, not the number of leads.
    """
    ps = [float(p) for p in percentiles]
    g = leads.agg(
        F.percentile(F.col("rating"), F.array(*[F.lit(p) for p in ps])).alias("_r"),
        F.percentile(F.col("review_count").cast("double"), F.array(*[F.lit(p) for p in ps])).alias("_c"),
        F.count("rating").alias("n_rating"),
        F.count("review_count").alias("n_reviews"),
    )
    exploded = g.select(
        F.posexplode(F.array(*[F.lit(p) for p in ps])).alias("_i", "p"), "_r", "_c", "n_rating",
        "n_reviews")
    return exploded.select(
        "p",
        F.when(F.col("n_rating") > 0, F.col("_r")[F.col("_i")]).cast("double").alias("rating_pct"),
        F.when(F.col("n_reviews") > 0, F.col("_c")[F.col("_i")]).cast("double").alias("reviews_pct"),
        "n_rating", "n_reviews",
    )


def approx_tier_calibration(leads: DataFrame, percentiles=PERCENTILES,
                            accuracy: int = 10000) -> DataFrame:
    """Percentiles from a quantile sketch: each is a value of the data whose rank
    is within ``1/accuracy`` of ``n`` of the exact rank."""
    ps = [float(p) for p in percentiles]
    arr = F.array(*[F.lit(p) for p in ps])
    g = leads.agg(
        F.percentile_approx(F.col("rating"), arr, accuracy).alias("_r"),
        F.percentile_approx(F.col("review_count"), arr, accuracy).alias("_c"),
    )
    return g.select(F.posexplode(arr).alias("_i", "p"), "_r", "_c").select(
        "p",
        F.col("_r")[F.col("_i")].cast("double").alias("rating_pct"),
        F.col("_c")[F.col("_i")].cast("double").alias("reviews_pct"),
    )


def top_areas(leads: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` areas with the most leads and their counts.

    Counting per area is a partial aggregation (one row per area and task
    before the shuffle) and the top ``k`` is taken without a global sort,
    so the counts are exact at no extra cost over a sketch.
    """
    counts = (leads.where(F.col("area").isNotNull())
              .groupBy("area").agg(F.count(F.lit(1)).alias("est_leads")))
    return counts.orderBy(F.col("est_leads").desc(), F.col("area").asc()).limit(k)


def area_tier_rollup(leads: DataFrame) -> DataFrame:
    """Lead counts by (city, area, tier) with subtotals per (city, area), city and overall.

    ``level`` is 3, 2, 1 or 0 for those groupings; a NULL city or area in a
    detail row is told apart from a subtotal by the level.
    """
    g = leads.rollup("city", "area", "priority_tier").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.col("has_phone")).alias("callable"),
    )
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0)).cast("int")
    return g.select("city", "area", "priority_tier", level.alias("level"), "leads", "callable")


def tier_mix_by_type(leads: DataFrame) -> DataFrame:
    """Per business type (NULL a value): leads per tier and the callable share.

    Shows whether one set of tier thresholds suits every type (caterers and
    hostels collect far fewer reviews than restaurants)."""
    g = leads.groupBy("business_type").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.col("priority_tier") == "HIGH").alias("high"),
        F.count_if(F.col("priority_tier") == "MEDIUM").alias("medium"),
        F.count_if(F.col("priority_tier") == "LOW").alias("low"),
        F.count_if(F.col("has_phone")).alias("callable"))
    return g.select("business_type", "leads", "high", "medium", "low", "callable",
                    ratio_half_up(F.col("callable"), F.col("leads")).alias("callable_pct"))


def tier_thresholds_by_type(leads: DataFrame, percentiles=PERCENTILES) -> DataFrame:
    """Exact rating and review-count percentiles per business type (NULL a value),
    for setting tier thresholds per type. Same definition as
    :func:`tier_calibration`, one row per type and percentile."""
    ps = [float(p) for p in percentiles]
    arr = F.array(*[F.lit(p) for p in ps])
    g = leads.groupBy("business_type").agg(
        F.percentile(F.col("rating"), arr).alias("_r"),
        F.percentile(F.col("review_count").cast("double"), arr).alias("_c"),
        F.count("rating").alias("n_rating"),
        F.count("review_count").alias("n_reviews"))
    exploded = g.select("business_type", F.posexplode(arr).alias("_i", "p"), "_r", "_c",
                        "n_rating", "n_reviews")
    return exploded.select(
        "business_type", "p",
        F.when(F.col("n_rating") > 0, F.col("_r")[F.col("_i")]).cast("double").alias("rating_pct"),
        F.when(F.col("n_reviews") > 0, F.col("_c")[F.col("_i")]).cast("double").alias("reviews_pct"),
        "n_rating", "n_reviews")
