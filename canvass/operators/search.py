"""Search planning and search-archive analytics.

A search is one (cell, business type) nearby lookup. The archive holds one
reply file per search run; these operators decide what to search next and
measure what the searches returned.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions.numeric import ratio_half_up, wall_clock
from canvass.operators.ranking import global_rank
from canvass.operators.spatial import nearest_distance, radius_join
from canvass.session import durable
from canvass.sources import archive as A

# The business types every cell is searched for.
SEARCH_TYPES = ("restaurant", "catering_service", "hostel", "grocery_store")
SEARCH_RADIUS_M = 500.0
RESULT_CAP = 20


def distinct_cells(cells: DataFrame) -> DataFrame:
    """Grid cells once per ``cell_id`` (repeated rows are copies)."""
    return cells.groupBy("cell_id").agg(F.first("lat").alias("lat"), F.first("lng").alias("lng"))


def search_requests(cells: DataFrame, types=SEARCH_TYPES) -> DataFrame:
    """Every distinct cell paired with every searched business type."""
    return distinct_cells(cells).select(
        "cell_id", "lat", "lng",
        F.explode(F.array(*[F.lit(t) for t in types])).alias("business_type"))


def searched_pairs(listing: DataFrame) -> DataFrame:
    """Distinct (cell_id, business_type) with any archive file, whatever its body.

    Only the two key columns are scanned, so file bodies are never read.
    """
    return listing.select("cell_id", "business_type").distinct()


def plan_crawl(cells: DataFrame, listing: DataFrame, types=SEARCH_TYPES) -> DataFrame:
    """The (cell, type) searches still to run: requests without any archive file."""
    return search_requests(cells, types).join(
        searched_pairs(listing), ["cell_id", "business_type"], "left_anti").select(
        "cell_id", "lat", "lng", "business_type")


def pending_cells(cells: DataFrame, listing: DataFrame, types=SEARCH_TYPES) -> DataFrame:
    """Cells missing at least one required type, with how many are missing."""
    return (plan_crawl(cells, listing, types)
            .groupBy("cell_id")
            .agg(F.first("lat").alias("lat"), F.first("lng").alias("lng"),
                 F.count(F.lit(1)).cast("int").alias("missing_types")))


def crawl_progress(cells: DataFrame, listing: DataFrame, types=SEARCH_TYPES) -> DataFrame:
    """One row: total, done and pending cells; files by state; places found."""
    total = distinct_cells(cells).agg(F.count(F.lit(1)).alias("total_cells"))
    pending = pending_cells(cells, listing, types).agg(F.count(F.lit(1)).alias("_pending"))
    files = A.file_summary(listing.select(*A.LISTING_COLUMNS, "body")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("state") == A.EMPTY).alias("empty_files"),
        F.count_if(F.col("state") == A.BAD).alias("bad_files"),
        F.coalesce(F.sum("n_docs"), F.lit(0)).cast("bigint").alias("places_found"),
    )
    return total.crossJoin(pending).crossJoin(files).select(
        "total_cells",
        (F.col("total_cells") - F.col("_pending")).alias("done_cells"),
        F.col("_pending").alias("pending_cells"),
        "files", "empty_files", "bad_files", "places_found")


def refresh_due_cells(cells: DataFrame, listing: DataFrame, now: dt.datetime,
                      max_age_days: int = 30, types=SEARCH_TYPES) -> DataFrame:
    """Cells whose newest required-type file is older than ``max_age_days``."""
    files = (listing.where(F.col("business_type").isin(*types))
             .select("cell_id", "business_type", "written_at"))
    per_cell = files.groupBy("cell_id").agg(
        F.max("written_at").alias("last_written"),
        F.count_distinct("business_type").cast("int").alias("types_present"))
    cutoff = wall_clock(now) - F.make_dt_interval(F.lit(max_age_days))
    due = per_cell.where(F.col("last_written") < cutoff)
    return distinct_cells(cells).join(due, "cell_id", "inner").select(
        "cell_id", "lat", "lng", "last_written", "types_present")


# -- nearby search from known places -----------------------------------------

def nearby_matches(requests: DataFrame, places: DataFrame, radius_m: float = SEARCH_RADIUS_M) -> DataFrame:
    """All places of the requested type within ``radius_m`` of each cell centre."""
    req = requests.select("cell_id", "business_type", F.col("lat").alias("c_lat"),
                          F.col("lng").alias("c_lng"))
    pl = places.select("place_id", "business_type", "latitude", "longitude", "review_count")
    return radius_join(pl, req, radius_m, ("latitude", "longitude"), ("c_lat", "c_lng"),
                       on=["business_type"]).select(
        "cell_id", "business_type", "place_id", "distance_m", "review_count")


def nearby_search(requests: DataFrame, places: DataFrame, radius_m: float = SEARCH_RADIUS_M,
                  k: int = RESULT_CAP, rank_by: str = "reviews") -> DataFrame:
    """Answer each request from known places: places of the requested type within
    ``radius_m`` of the cell centre, the top ``k`` by review count (NULL last)
    then place id, with the uncapped ``match_count``. ``rank_by="distance"``
    ranks the nearest places first instead.

    ``requests``: cell_id, lat, lng, business_type. ``places``: place_id,
    business_type, latitude, longitude, review_count.
    """
    # The join runs once; ranks and counts both read the stored narrow rows.
    matches = durable(nearby_matches(requests, places, radius_m))
    if rank_by == "distance":
        order = [F.col("distance_m").asc(), F.col("place_id").asc()]
    else:
        order = [F.col("review_count").desc_nulls_last(), F.col("place_id").asc()]
    # A rank-limited window keeps at most k rows per request on every task
    # before the shuffle, and the uncapped count is a partial aggregate, so a
    # dense request never moves all of its matches into one task.
    w = Window.partitionBy("cell_id", "business_type").orderBy(*order)
    top = (matches.select("cell_id", "business_type", "place_id", "distance_m", "review_count",
                          F.row_number().over(w).cast("int").alias("rank"))
           .where(F.col("rank") <= k))
    counts = matches.groupBy("cell_id", "business_type").agg(F.count(F.lit(1)).alias("match_count"))
    return top.join(counts, ["cell_id", "business_type"]).select(
        "cell_id", "business_type", "place_id", "rank", "distance_m", "match_count")


def unreached_places(places: DataFrame, cells: DataFrame, listing: DataFrame,
                     radius_m: float = SEARCH_RADIUS_M, types=SEARCH_TYPES) -> DataFrame:
    """Known places of a searched type with no searched centre of their type within
    ``radius_m``, and the distance to the nearest grid cell centre of any kind."""
    pl = (places.where(F.col("business_type").isin(*types))
          .select("place_id", "business_type", F.col("latitude").alias("lat"),
                  F.col("longitude").alias("lng")))
    grid = distinct_cells(cells)
    searched = (listing.where(F.col("business_type").isin(*types))
                .select("cell_id", "business_type").distinct()
                .join(grid, "cell_id", "inner")
                .select("business_type", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")))
    reached = radius_join(pl, searched, radius_m, ("lat", "lng"), ("c_lat", "c_lng"),
                          on=["business_type"]).select("place_id").distinct()
    gaps = durable(pl.join(reached, "place_id", "left_anti"))
    centres = grid.select(F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    nearest = nearest_distance(gaps, centres, "place_id")
    return gaps.join(nearest, "place_id", "left").select("place_id", "business_type", "nearest_m")


# -- archive yield -------------------------------------------------------------

def cap_saturation(listing: DataFrame, cap: int = RESULT_CAP) -> DataFrame:
    """Per (cell, type) with a JSON-array file: files, files at the cap, the
    largest reply and distinct places returned.

    Bodies are parsed once; file counts come from each file's first row and
    distinct places from the element rows, in one aggregation."""
    rows = A.parsed_once(listing).where(F.col("state") != A.BAD)
    first = F.col("first_row")
    return rows.groupBy("cell_id", "business_type").agg(
        F.count_if(first).alias("files"),
        F.count_if(first & (F.col("n_docs") == cap)).alias("saturated_files"),
        F.max("n_docs").cast("int").alias("max_results"),
        F.count_distinct("place_id").alias("distinct_places"))


def search_yield(listing: DataFrame) -> DataFrame:
    """Per business type of the files: files by state, documents, distinct places
    and the share of documents that repeat an already returned place."""
    rows = A.parsed_once(listing)
    first = F.col("first_row")
    g = rows.groupBy("business_type").agg(
        F.count_if(first).alias("files"),
        F.count_if(first & (F.col("state") == A.BAD)).alias("bad_files"),
        F.count_if(first & (F.col("state") == A.EMPTY)).alias("empty_files"),
        F.count(F.col("position")).alias("documents"),
        F.count_distinct("place_id").alias("distinct_places"))
    return g.select(
        "business_type", "files", "bad_files", "empty_files", "documents", "distinct_places",
        ratio_half_up(F.col("documents") - F.col("distinct_places"), F.col("documents"))
        .alias("repeat_pct"))


def _cell_documents(listing: DataFrame) -> DataFrame:
    return (A.documents(listing)
            .where(F.col("place_id").isNotNull())
            .select(F.col("doc_cell_id").alias("cell_id"), "place_id"))


def approx_distinct_places(listing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per document cell: exact document count and a HyperLogLog estimate of
    distinct place ids (relative standard deviation ``rsd``).

    The sketch of a cell starts small and grows with its places, so that many
    cells with few places each need little memory."""
    registers = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)  # as a power of two
    # Sketches skip empty texts, so they are fed with hashes.
    sketch = F.hll_sketch_agg(F.xxhash64("place_id"), F.lit(registers))
    return _cell_documents(listing).groupBy("cell_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.hll_sketch_estimate(sketch).cast("double").alias("est_places"))


def cell_overlap(listing: DataFrame) -> DataFrame:
    """Per document cell: documents, distinct places, places also returned for
    another cell, and their share."""
    docs = _cell_documents(listing).where(F.col("cell_id").isNotNull())
    per_cell = docs.groupBy("cell_id").agg(F.count(F.lit(1)).alias("documents"))
    pairs = docs.select("cell_id", "place_id").distinct()
    spread = pairs.groupBy("place_id").agg(F.count(F.lit(1)).alias("_cells"))
    flagged = pairs.join(spread, "place_id").groupBy("cell_id").agg(
        F.count(F.lit(1)).alias("distinct_places"),
        F.count_if(F.col("_cells") > 1).alias("shared_places"))
    return per_cell.join(flagged, "cell_id").select(
        "cell_id", "documents", "distinct_places", "shared_places",
        ratio_half_up(F.col("shared_places"), F.col("distinct_places")).alias("overlap_pct"))


def archive_run_summary(listing: DataFrame) -> DataFrame:
    """Per crawler run (``run_date`` and the run id in the path): files, cells,
    types, empty and bad replies, documents, distinct places, and places the
    archive shows for the first time in that run (by the earliest written
    file holding them, ties to the smallest path)."""
    run_id = F.regexp_extract(F.col("path"), r"^raw/[^/]+/([^/]+)/", 1)
    # Bodies are parsed once; both aggregations below read the stored narrow rows.
    rows = durable(A.parsed_once(listing).select(
        "path", "run_date", "written_at", "cell_id", "business_type", "first_row", "state", "position",
        "place_id", run_id.alias("run_id")))
    first = F.col("first_row")
    per_run = rows.groupBy("run_date", "run_id").agg(
        F.count_if(first).alias("files"),
        F.count_distinct(F.when(first, F.col("cell_id"))).alias("cells"),
        F.count_distinct(F.when(first, F.col("business_type"))).alias("business_types"),
        F.count_if(first & (F.col("state") == A.EMPTY)).alias("empty_files"),
        F.count_if(first & (F.col("state") == A.BAD)).alias("bad_files"),
        F.count(F.col("position")).alias("documents"),
        F.count_distinct("place_id").alias("distinct_places"))
    firsts = (rows.where(F.col("place_id").isNotNull()).groupBy("place_id")
              .agg(F.min(F.struct("written_at", "path", "run_date", "run_id")).alias("_f")))
    new = firsts.groupBy(F.col("_f.run_date").alias("run_date"), F.col("_f.run_id").alias("run_id")) \
        .agg(F.count(F.lit(1)).alias("new_places"))
    return (per_run.join(new, ["run_date", "run_id"], "left")
            .select("run_date", "run_id", "files", "cells", "business_types", "empty_files", "bad_files",
                    "documents", "distinct_places",
                    F.coalesce("new_places", F.lit(0)).alias("new_places")))


def review_growth(docs: DataFrame) -> DataFrame:
    """How fast places gain reviews between crawls: a sign of present footfall.

    ``docs`` are place documents with the ``run_date`` of their file. The
    greatest count of a run day counts; places seen on one day only are left
    out. The rate is negative when reviews were removed.
    """
    daily = (docs.where(F.col("place_id").isNotNull() & F.col("review_count").isNotNull())
             .groupBy("place_id", "run_date").agg(F.max("review_count").alias("reviews")))
    ends = daily.groupBy("place_id").agg(
        F.min("run_date").alias("first_date"), F.max("run_date").alias("last_date"),
        F.min_by("reviews", "run_date").alias("first_reviews"),
        F.max_by("reviews", "run_date").alias("last_reviews")).where("first_date < last_date")
    gained = F.col("last_reviews") - F.col("first_reviews")
    days = F.datediff("last_date", "first_date")
    return ends.withColumn("reviews_per_30_days", (gained * 30).cast("double") / days)


# -- where further searches pay off ---------------------------------------------------

NEIGHBOUR_M = 2 * SEARCH_RADIUS_M  # up to here two search circles meet


def rank_pending_searches(cells: DataFrame, listing: DataFrame, radius_m: float = NEIGHBOUR_M) -> DataFrame:
    """Open searches in the order of the places that they should find.

    That is the mean of the largest replies to past searches of the same type
    nearby, or without any nearby, to all past searches of the type.
    """
    past = durable(cap_saturation(listing).join(distinct_cells(cells), "cell_id").select(
        "business_type", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"), F.col("max_results").alias("found")))
    pending = durable(plan_crawl(cells, listing))
    near = radius_join(pending, past, radius_m, ("lat", "lng"), ("c_lat", "c_lng"), ["business_type"]) \
        .groupBy("cell_id", "business_type").agg(F.count(F.lit(1)).alias("neighbours"), F.avg("found").alias("nearby"))
    usual = past.groupBy("business_type").agg(F.avg("found").alias("usual"))
    expected = pending.join(near, ["cell_id", "business_type"], "left").join(F.broadcast(usual), "business_type", "left") \
        .select("cell_id", "business_type", F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
                F.coalesce("nearby", "usual").alias("expected_places"))
    order = [F.desc_nulls_last("expected_places"), F.asc("cell_id"), F.asc("business_type")]
    return global_rank(expected, order).select(
        "rank", "cell_id", "business_type", "neighbours", "expected_places")


def hidden_place_estimate(listing: DataFrame, cap: int = RESULT_CAP) -> DataFrame:
    """How many places searches that hit the result cap have probably never shown.

    Each archived reply is one look at the same spot. Places seen only once,
    measured against those seen twice, tell how many were never seen (the
    bias-corrected Chao2 estimate). Searches looked at once are left out.
    """
    rows = durable(A.parsed_once(listing).where(F.col("state") != A.BAD)
                   .select("path", "cell_id", "business_type", "first_row", "n_docs", "place_id"))
    search = ["cell_id", "business_type"]
    runs = rows.groupBy(*search).agg(F.count_if("first_row").alias("runs"), F.bool_or(F.col("n_docs") == cap).alias("capped"))
    looks = rows.where(F.col("place_id").isNotNull()).select(*search, "path", "place_id").distinct() \
        .groupBy(*search, "place_id").agg(F.count(F.lit(1)).alias("looks"))
    seen = looks.groupBy(*search).agg(
        F.count(F.lit(1)).alias("seen_places"), F.count_if(F.col("looks") == 1).alias("seen_once"),
        F.count_if(F.col("looks") == 2).alias("seen_twice"))
    once, runs_made = F.col("seen_once"), F.col("runs")
    return (runs.where("runs >= 2 AND capped").drop("capped").join(seen, search, "left").fillna(0)
            .withColumn("hidden_places", (runs_made - 1) / runs_made * once * (once - 1) / (2 * (F.col("seen_twice") + 1))))
