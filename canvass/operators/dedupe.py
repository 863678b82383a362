"""Duplicate detection: one document per key, shared phones, listing clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.operators.spatial import radius_join
from canvass.session import durable


def dedupe_by_key(docs: DataFrame, key: str = "place_id") -> DataFrame:
    """One document per key (NULL one group): the smallest business type, then
    cell id, path and position (NULL last), with the group's document count."""
    order = F.struct(
        F.col("business_type").isNull(), F.col("business_type"),
        F.col("cell_id").isNull(), F.col("cell_id"),
        F.col("path").isNull(), F.col("path"),
        F.col("position"))
    picked = docs.groupBy(key).agg(
        F.min_by(F.struct("business_type", "cell_id", "path", "position"), order).alias("_d"),
        F.count(F.lit(1)).alias("copies"))
    return picked.select(key, "_d.business_type", "_d.cell_id", "_d.path",
                         F.col("_d.position").cast("int").alias("position"), "copies")


def shared_phones(leads: DataFrame) -> DataFrame:
    """Cleaned phones held by two or more leads, with distinct places and names."""
    rows = leads.where(F.col("place_id").isNotNull() & F.col("phone_clean").isNotNull()
                       & (F.col("phone_clean") != ""))
    g = rows.groupBy("phone_clean").agg(
        F.count_distinct("place_id").alias("places"),
        F.count_distinct(F.trim(F.col("name"))).alias("names"),
        F.first("has_phone").alias("has_phone"))
    return g.where(F.col("places") >= 2)


def link_listings(leads: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """Edges ``(src, dst)`` between leads that are probably one business.

    Leads sharing a phone are linked to the smallest place id holding that
    phone (a star per phone, so a phone shared by many leads adds one edge
    per lead, never all pairs). Leads with the same trimmed, lower-cased
    name are linked when within ``radius_m`` metres: those at one spot to the
    smallest place id there, and these to each other by a bucketed radius join.
    """
    base = leads.where(F.col("place_id").isNotNull())
    phones = base.where(F.col("phone_clean").isNotNull() & (F.col("phone_clean") != ""))
    hubs = phones.groupBy("phone_clean").agg(F.min("place_id").alias("dst"))
    phone_edges = phones.join(hubs, "phone_clean").select(F.col("place_id").alias("src"), "dst")
    named = base.select("place_id", F.lower(F.trim(F.col("name"))).alias("_name"),
                        "latitude", "longitude") \
        .where(F.col("_name").isNotNull() & (F.col("_name") != "")
               & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    spot = ["_name", "latitude", "longitude"]
    spots = named.groupBy(spot).agg(F.min("place_id").alias("dst"))
    same_spot = named.join(spots, spot).select(F.col("place_id").alias("src"), "dst")
    left = spots.withColumnRenamed("dst", "src")
    right = spots.select("dst", "_name", F.col("latitude").alias("r_lat"), F.col("longitude").alias("r_lng"))
    near = radius_join(left, right, radius_m, ("latitude", "longitude"), ("r_lat", "r_lng"),
                       on=["_name"]).where("src > dst").select("src", "dst")
    return phone_edges.unionByName(same_spot).unionByName(near).where(F.col("src") != F.col("dst"))


def connected_components(edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label. Rounds are distributed joins and aggregations; each round's labels
    are checkpointed to the shared checkpoint folder, which cuts the lineage
    and lets a lost executor's work be re-read instead of recomputed.
    Rounds continue until no label changes (pointer jumping halves label
    chains each round, so few rounds are needed). Returns ``node, component``.
    """
    both = durable(edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    labels = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("label")) \
        .select(F.col("src").alias("node"), "label")
    labels = durable(labels)
    for _ in range(max_rounds + 1):
        neighbour = (both.join(labels.withColumnRenamed("node", "dst"), "dst")
                     .groupBy("src").agg(F.min("label").alias("_nl")))
        stepped = (labels.join(neighbour.withColumnRenamed("src", "node"), "node", "left")
                   .select("node", F.least("label", F.coalesce("_nl", "label")).alias("label")))
        jumped = (stepped.alias("a")
                  .join(stepped.alias("b"), F.col("a.label") == F.col("b.node"), "left")
                  .select(F.col("a.node").alias("node"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label")))
                          .alias("label")))
        jumped = durable(jumped)
        changed = (jumped.alias("n").join(labels.alias("o"), "node")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
    raise RuntimeError(f"connected components did not settle within {max_rounds} rounds")


def duplicate_listing_clusters(leads: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """Leads in clusters of two or more: shared phone, or same name close by,
    followed transitively. ``cluster_id`` is the smallest place id of the cluster."""
    comps = connected_components(link_listings(leads, radius_m))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comps.join(sizes, "component").where(F.col("cluster_size") >= 2)
            .select(F.col("node").alias("place_id"), F.col("component").alias("cluster_id"),
                    "cluster_size"))
