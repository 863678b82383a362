"""Leads over time: how the leads table stood after every load day, at once.

A place's newest document of a load day counts until a later day brings
another. So every place is a short row of versions, each with the days it
stood for, and no day has to be rebuilt from all earlier loads.
"""

from __future__ import annotations

import datetime as dt
import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions.numeric import newest_first_key
from canvass.operators import leads as L
from canvass.operators import staging as S
from canvass.operators.history import document_ids
from canvass.session import durable

VERSION_COLUMNS = ["place_id", "name", "phone_clean", "has_phone", "priority_tier", "rating", "review_count",
                   "shown_from", "shown_until"]


def load_days(raw: DataFrame) -> list[dt.date]:
    """The calendar days on which anything was loaded, in order."""
    days = raw.where(F.col("ingested_at").isNotNull()).select(F.to_date("ingested_at").alias("day")).distinct()
    return sorted(r["day"] for r in days.collect())


def lead_versions(raw: DataFrame) -> DataFrame:
    """One row per lead and stretch of days for which it stood unchanged.

    ``shown_from`` is the load day of its document, ``shown_until`` the first
    load day with a newer one of the same place (null: none). The newest
    document of a day counts, as in :func:`canvass.operators.history.leads_as_of`.
    Documents without an id form one place.
    """
    rows = document_ids(raw).where(F.col("ingested_at").isNotNull())
    key = newest_first_key(F.col("ingested_at"), F.col("raw_data"))
    per_day = rows.groupBy("place_id", F.to_date("ingested_at").alias("day")).agg(
        F.min(F.struct(key.alias("key"), "ingested_at")).alias("newest"))
    staged = S.stage_places(per_day.select(F.col("newest.key.k3").alias("raw_data"), "newest.ingested_at"))
    following = Window.partitionBy("place_id").orderBy("shown_from")
    stretches = staged.withColumn("shown_from", F.to_date("ingested_at")) \
        .withColumn("shown_until", F.lead("shown_from").over(following))
    return L.add_lead_flags(L.drop_closed(stretches)).select(*VERSION_COLUMNS)


def coverage_history(raw: DataFrame) -> DataFrame:
    """Leads after each load day: all, callable, by tier, and those refreshed that day.

    A version counts from its first day on and no longer from the day that
    replaces it, so each day's figures are running sums of daily changes.
    """
    counted = {"total_leads": F.lit(True), "callable_leads": F.col("has_phone")} | {
        f"{tier.lower()}_leads": F.col("priority_tier") == tier for tier in L.TIERS}
    changes = lead_versions(raw).select(
        *(F.when(value, 1).otherwise(0).alias(name) for name, value in counted.items()),
        F.explode(F.array(F.struct(F.col("shown_from").alias("day"), F.lit(1).alias("sign")),
                          F.struct(F.col("shown_until").alias("day"), F.lit(-1).alias("sign")))).alias("at"))
    daily = changes.where("at.day IS NOT NULL").groupBy(F.col("at.day").alias("load_date")).agg(
        *(F.sum(F.col(name) * F.col("at.sign")).alias(name) for name in counted),
        F.count_if(F.col("at.sign") == 1).alias("refreshed_leads"))
    days = raw.where(F.col("ingested_at").isNotNull()).groupBy(F.to_date("ingested_at").alias("load_date")).agg(
        F.max(F.col("ingested_at").cast("timestamp_ntz")).alias("last_load"))
    so_far = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)  # over a row per day
    return days.join(daily, "load_date", "left").select(
        "load_date", "last_load",
        *(F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in counted),
        F.coalesce("refreshed_leads", F.lit(0)).alias("refreshed_leads"))


# -- calls per day ------------------------------------------------------------------

def _day_blocks(first: Column, end: Column, days: int) -> Column:
    """The fewest aligned blocks of 1, 2, 4, ... days that make up the days from
    ``first`` up to ``end``, at most two of each size."""
    def of_size(size: int) -> Column:
        def within(size: int, block: Column) -> Column:
            return (block * size >= first) & ((block + 1) * size <= end)

        ends = F.array_distinct(F.array(F.ceil(first / size), F.floor(end / size) - 1))
        kept = F.filter(ends, lambda b: within(size, b) & ~within(size * 2, F.floor(b / 2)))
        return F.transform(kept, lambda b: F.struct(F.lit(size).alias("size"), b.alias("block")))

    return F.flatten(F.array(*(of_size(2**power) for power in range(days.bit_length() + 1))))


def _choose(per_day: int, days: int):
    """A function that deals the best versions to the days, no place twice."""
    def choose(versions: pd.DataFrame) -> pd.DataFrame:
        ordered = versions.sort_values(["tier", "rating_key", "review_key", "place_id"]).reset_index(drop=True)
        starting: dict[int, list[int]] = {}
        for rank, first in enumerate(ordered["first"]):
            starting.setdefault(first, []).append(rank)
        places, ends = ordered["place_id"].tolist(), ordered["end"].tolist()
        waiting: list[int] = []
        offered: set[str] = set()
        offers = []
        for day in range(days):
            for rank in starting.get(day, []):
                heapq.heappush(waiting, rank)
            position = 0
            while waiting and position < per_day:
                rank = heapq.heappop(waiting)
                if ends[rank] > day and places[rank] not in offered:
                    position += 1
                    offered.add(places[rank])
                    offers.append((day, position, places[rank], ordered["first"][rank]))
        return pd.DataFrame(offers, columns=["day", "position", "place_id", "first"])

    return choose


def daily_call_plan(raw: DataFrame, per_day: int = 6) -> DataFrame:
    """Each load day's ``per_day`` best callable leads that no earlier day offered.

    By the n-th day at most ``n * per_day`` places are gone, so only as many
    leads of that day can matter. Versions are ranked within blocks of days
    that they fully stand for, and the best of each block go on to one task
    that deals them out day by day. How many these are depends on the number
    of days, not of places.
    """
    days = load_days(raw)
    numbers = F.array(*map(F.lit, days)) if days else F.array().cast("array<date>")
    versions = durable(lead_versions(raw).where(F.col("has_phone") & F.col("place_id").isNotNull()))
    numbered = versions.select(
        "place_id", "priority_tier", "rating", "review_count",
        (F.array_position(numbers, F.col("shown_from")) - 1).cast("int").alias("first"),
        F.coalesce(F.array_position(numbers, F.col("shown_until")) - 1, F.lit(len(days))).cast("int").alias("end"))
    best = Window.partitionBy("at").orderBy(*L.call_order())
    standing = numbered.withColumn("at", F.explode(_day_blocks(F.col("first"), F.col("end"), len(days)))) \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_day * max(len(days), 1)) \
        .where(F.col("rank") <= per_day * (F.col("at.block") + 1) * F.col("at.size"))
    # Keys that sort as the call order does: null first, then descending.
    lowest = F.lit(float("-inf"))
    keyed = standing.select(
        "place_id", "first", "end",
        F.when(F.col("priority_tier") == "HIGH", 1).when(F.col("priority_tier") == "MEDIUM", 2).otherwise(3).alias("tier"),
        F.coalesce(-F.col("rating"), lowest).alias("rating_key"),
        F.coalesce(-F.col("review_count").cast("double"), lowest).alias("review_key")).distinct()
    offers = keyed.groupBy().applyInPandas(
        _choose(per_day, len(days)), "day int, position int, place_id string, first int")
    offers = offers.select(F.get(numbers, F.col("day")).alias("call_date"), "position", "place_id",
                           F.get(numbers, F.col("first")).alias("shown_from"))
    return versions.join(F.broadcast(offers), ["place_id", "shown_from"]).select(  # per_day rows a day
        "call_date", "position", "place_id", "name", F.col("phone_clean").alias("phone"), "priority_tier",
        "rating", "review_count")
