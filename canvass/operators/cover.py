"""Which searches a refresh crawl can leave out without losing a known place."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.operators.ranking import global_rank
from canvass.operators.search import SEARCH_TYPES
from canvass.session import durable
from canvass.sources import archive as A


def found_places(listing: DataFrame, types=SEARCH_TYPES) -> tuple[DataFrame, DataFrame]:
    """Past searches with their number of places, and which places each one found."""
    rows = durable(A.parse_files(listing.where(F.col("business_type").isin(*types)))
                   .where(F.col("state") != A.BAD).select("cell_id", "business_type", "place_id").distinct())
    searches = rows.groupBy("cell_id", "business_type").agg(F.count("place_id").alias("places"))
    return searches, rows.where(F.col("place_id").isNotNull())


def greedy_cover(members: DataFrame) -> DataFrame:
    """``search`` and ``needed`` for ``members (search, place)``, distinct pairs.

    Goes through the searches in ascending order: one is not needed when each
    of its places is also in another search that was not left out before. So a
    place can only make its last search needed, and does so if all others are
    left out. Each round settles every search whose places allow it: needed
    with one place that has nothing else, not needed once each place is in a
    needed search. Rounds work on what is still open, and are as many as the
    longest chain of searches that wait for each other.
    """
    last = members.groupBy("place").agg(F.max("search").alias("last"), F.count(F.lit(1)).alias("searches"))
    waiting = durable(members.join(last, "place").where("search < last")
                      .select("place", "last", F.col("search").alias("other")))
    alone = last.where("searches = 1").select(F.col("last").alias("search"), F.lit(True).alias("needed")).distinct()
    searches = members.select("search").distinct()
    # A search that is the last one of no place is never needed.
    free = searches.join(last.select(F.col("last").alias("search")), "search", "left_anti")
    settled = durable(alone.unionByName(free.withColumn("needed", F.lit(False))))
    done = [settled]
    waiting = waiting.join(settled.select(F.col("search").alias("last")), "last", "left_anti")
    while True:
        seen = durable(waiting.join(settled.withColumnRenamed("search", "other"), "other", "left"))
        places = seen.groupBy("last", "place").agg(
            F.coalesce(F.bool_or("needed"), F.lit(False)).alias("safe"),
            F.bool_or(F.col("needed").isNull()).alias("open"))
        verdicts = places.groupBy("last").agg(F.bool_or(~F.col("safe") & ~F.col("open"))
                                              .alias("needed"), F.bool_and("safe").alias("spare"))
        settled = durable(verdicts.where("needed OR spare").select(F.col("last").alias("search"), "needed"))
        if settled.isEmpty():
            break
        done.append(settled)
        waiting = seen.where("needed IS NULL").drop("needed") \
            .join(places.where("safe").select("last", "place"), ["last", "place"], "left_anti") \
            .join(settled.select(F.col("search").alias("last")), "last", "left_anti")
    return reduce(DataFrame.unionByName, done)


def skippable_searches(listing: DataFrame, types=SEARCH_TYPES) -> DataFrame:
    """Past searches with their number of places, and whether they can be skipped.

    Searches with the fewest places are left out first (ties: smallest cell,
    then type). Every place stays in some search that is not skipped.
    """
    searches, found = found_places(listing, types)
    ranked = durable(global_rank(searches, [F.col(c).asc() for c in ("places", "cell_id", "business_type")], "search"))
    members = found.join(ranked.drop("places"), ["cell_id", "business_type"]).select(
        "search", F.col("place_id").alias("place"))
    cover = greedy_cover(durable(members))
    return ranked.join(cover, "search", "left").select(
        "cell_id", "business_type", "places", (~F.coalesce("needed", F.lit(False))).alias("skip"))
