"""Hexagonal search grids: assign points, centres, disks, seed and polygon covers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.documents import doc_field, parse_document
from canvass.functions.geo import DEFAULT_LATTICE, Lattice


def assign_cells(points: DataFrame, lat: str = "latitude", lng: str = "longitude",
                 lattice: Lattice = DEFAULT_LATTICE) -> DataFrame:
    """Add axial ``q``, ``r`` and ``cell_id`` of the cell containing each point."""
    q, r = lattice.assign(F.col(lat), F.col(lng))
    return points.withColumns({"q": q, "r": r}).withColumn(
        "cell_id", Lattice.cell_id(F.col("q"), F.col("r")))


def cell_centers(cells: DataFrame, lattice: Lattice = DEFAULT_LATTICE) -> DataFrame:
    """Add the centre ``lat``, ``lng`` of each axial cell ``(q, r)``."""
    lat, lng = lattice.center(F.col("q"), F.col("r"))
    return cells.withColumns({"lat": lat, "lng": lng})


def place_points(raw: DataFrame) -> DataFrame:
    """Distinct (place_id, latitude, longitude) of landed documents, no NULLs."""
    doc = parse_document(F.col("raw_data"))
    pts = raw.select(doc_field(doc, "place_id").alias("place_id"),
                     doc_field(doc, "latitude").alias("latitude"),
                     doc_field(doc, "longitude").alias("longitude"))
    return pts.dropna().distinct()


def places_per_cell(assigned: DataFrame, lattice: Lattice = DEFAULT_LATTICE) -> DataFrame:
    """One row per occupied cell with its centre and number of distinct places."""
    per_cell = assigned.groupBy("q", "r").agg(F.count_distinct("place_id").alias("n_places"))
    centred = cell_centers(per_cell, lattice)
    return centred.select(Lattice.cell_id(F.col("q"), F.col("r")).alias("cell_id"),
                          "q", "r", "lat", "lng", "n_places")


def grid_disk(seeds: DataFrame, rings: str = "rings", lat: str = "lat", lng: str = "lng",
              lattice: Lattice = DEFAULT_LATTICE) -> DataFrame:
    """Every cell within ``rings`` steps of each seed's cell, with its step count.

    A disk of k rings holds ``1 + 3k(k+1)`` cells; the two ``explode`` steps
    enumerate exactly those offsets.
    """
    q0, r0 = lattice.assign(F.col(lat), F.col(lng))
    k = F.col(rings).cast("bigint")
    based = seeds.withColumns({"_q0": q0, "_r0": r0, "_k": k})
    with_dq = based.withColumn("_dq", F.explode(F.sequence(-F.col("_k"), F.col("_k"))))
    lo = F.greatest(-F.col("_k"), -F.col("_dq") - F.col("_k"))
    hi = F.least(F.col("_k"), -F.col("_dq") + F.col("_k"))
    with_dr = with_dq.withColumn("_dr", F.explode(F.sequence(lo, hi)))
    q = F.col("_q0") + F.col("_dq")
    r = F.col("_r0") + F.col("_dr")
    steps = F.greatest(F.abs(F.col("_dq")), F.abs(F.col("_dr")), F.abs(F.col("_dq") + F.col("_dr")))
    cols = [c for c in seeds.columns]
    return with_dr.select(*cols, q.alias("q"), r.alias("r"), steps.cast("int").alias("steps")) \
        .withColumn("cell_id", Lattice.cell_id(F.col("q"), F.col("r")))


def cover_seeds(seeds: DataFrame, lattice: Lattice = DEFAULT_LATTICE) -> DataFrame:
    """Distinct union of all seed disks with centres and the number of covering seeds."""
    disks = grid_disk(seeds, lattice=lattice)
    per_cell = disks.groupBy("q", "r").agg(F.count_distinct("seed_name").alias("n_seeds"))
    centred = cell_centers(per_cell, lattice)
    return centred.select(Lattice.cell_id(F.col("q"), F.col("r")).alias("cell_id"),
                          "lat", "lng", "n_seeds")


def point_in_ring(ring: Column, px: Column, py: Column) -> Column:
    """Even-odd rule for a point in a ring of ``struct(lng, lat)`` vertices.

    The ring is treated as closed (last vertex joins the first); repeated
    vertices form zero-length edges that never cross the ray.
    """
    n = F.size(ring)

    def crosses(acc, i):
        a = F.element_at(ring, i + 1)
        b = F.element_at(ring, F.pmod(i + 1, n) + 1)
        ay, by, ax, bx = a["lat"], b["lat"], a["lng"], b["lng"]
        straddles = (ay > py) != (by > py)
        x_at = F.when(straddles, (bx - ax) * (py - ay) / (by - ay) + ax)
        hit = straddles & (px < x_at)
        return acc != F.coalesce(hit, F.lit(False))

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(False), crosses)


def cover_polygon(regions: DataFrame, name: str = "area_name", ring: str = "ring",
                  lattice: Lattice = DEFAULT_LATTICE, partitions: int | None = None) -> DataFrame:
    """Cells whose centres lie inside each region polygon (even-odd rule in the
    longitude/latitude plane), one row per region and cell.

    Candidate cells come from the lattice rows crossing the region's bounding
    box; rows are spread over the cluster before each is expanded into cells.
    """
    a = lattice.edge_m
    R = lattice.radius_m
    lngs = F.transform(F.col(ring), lambda v: v["lng"])
    lats = F.transform(F.col(ring), lambda v: v["lat"])
    boxed = regions.select(
        F.col(name).alias("_name"), F.col(ring).alias("_ring"),
        F.array_min(lngs).alias("_x0"), F.array_max(lngs).alias("_x1"),
        F.array_min(lats).alias("_y0"), F.array_max(lats).alias("_y1"),
    ).where(F.size("_ring") >= 3)

    def to_y(lat_col: Column) -> Column:
        return F.lit(R) * (F.radians(lat_col) - F.lit(math.radians(lattice.lat0)))

    def to_x(lng_col: Column) -> Column:
        return F.lit(R * lattice.cos_lat0) * (F.radians(lng_col) - F.lit(math.radians(lattice.lng0)))

    r_lo = F.floor(to_y(F.col("_y0")) / F.lit(1.5 * a)) - 1
    r_hi = F.ceil(to_y(F.col("_y1")) / F.lit(1.5 * a)) + 1
    rows = boxed.withColumn("r", F.explode(F.sequence(r_lo.cast("bigint"), r_hi.cast("bigint"))))
    n = partitions or regions.sparkSession.sparkContext.defaultParallelism
    rows = rows.repartition(n)
    width = a * math.sqrt(3.0)
    q_lo = F.floor(to_x(F.col("_x0")) / F.lit(width) - F.col("r") / 2) - 1
    q_hi = F.ceil(to_x(F.col("_x1")) / F.lit(width) - F.col("r") / 2) + 1
    cells = rows.withColumn("q", F.explode(F.sequence(q_lo.cast("bigint"), q_hi.cast("bigint"))))
    lat, lng = lattice.center(F.col("q"), F.col("r"))
    centred = cells.withColumns({"lat": lat, "lng": lng})
    inside = centred.where(point_in_ring(F.col("_ring"), F.col("lng"), F.col("lat")))
    return inside.select(F.col("_name").alias(name),
                         Lattice.cell_id(F.col("q"), F.col("r")).alias("cell_id"), "lat", "lng")


def extend_grid(regions: DataFrame, seeds: DataFrame, grid: DataFrame, lattice: Lattice = DEFAULT_LATTICE) -> DataFrame:
    """Cells wanted by regions or seeds whose ground ``grid (lat, lng)`` does not cover.

    A cell is covered when the centre of a grid row lies in it, whatever the
    row calls its cell. Counts the regions and seeds that want each cell.
    """
    none = F.lit(0).cast("bigint")
    wanted = cover_polygon(regions, lattice=lattice).groupBy("cell_id").agg(
        F.first("lat").alias("lat"), F.first("lng").alias("lng"), F.count_distinct("area_name").alias("n_areas"), none.alias("n_seeds")
    ).unionByName(cover_seeds(seeds, lattice).select("cell_id", "lat", "lng", none.alias("n_areas"), "n_seeds"))
    covered = assign_cells(grid.select("lat", "lng"), "lat", "lng", lattice).select("cell_id").distinct()
    return wanted.groupBy("cell_id").agg(
        F.first("lat").alias("lat"), F.first("lng").alias("lng"), F.sum("n_areas").alias("n_areas"),
        F.sum("n_seeds").alias("n_seeds")).join(covered, "cell_id", "left_anti")
