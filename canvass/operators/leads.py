"""Leads: newest staged row per place, open places only, callable flag and tier."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions import text
from canvass.functions.documents import doc_field, parse_document
from canvass.functions.numeric import newest_first_key
from canvass.operators.ranking import global_rank
from canvass.operators.staging import STAGED_COLUMNS, flatten_places, stage_places

# The status the closed-place filter removes. The place service itself
# reports closed places as CLOSED_PERMANENTLY, which this value does not
# match; pass both spellings in ``closed_statuses`` to drop those too.
CLOSED_STATUSES = ("PERMANENTLY_CLOSED",)
TIERS = ("HIGH", "MEDIUM", "LOW")


@dataclass(frozen=True)
class TierRules:
    """Priority thresholds; the first matching rule wins."""

    min_reviews: int = 10          # below this, or no rating: LOW
    high_rating: float = 4.2
    high_reviews: int = 300
    medium_rating: float = 4.0
    medium_reviews: int = 10
    established_rating: float = 3.5
    established_reviews: int = 50


def latest_per_key(staged: DataFrame, key: str = "place_id", ts: str = "ingested_at",
                   tiebreak: str = "raw_data", columns: list[str] | None = None) -> DataFrame:
    """One row per key value (NULL is one group): the newest ``ts`` (NULL counts
    as newest), ties to the smallest ``tiebreak`` text (NULL last).

    Written as a grouped ``min_by`` rather than a window: the aggregate runs
    partially before the shuffle, so a key holding a large share of all rows
    is reduced on every map task instead of being sorted in one task.
    """
    cols = columns or [c for c in staged.columns if c != tiebreak]
    payload = F.struct(*[F.col(c) for c in cols])
    order = newest_first_key(F.col(ts), F.col(tiebreak))
    picked = staged.groupBy(key).agg(F.min_by(payload, order).alias("_row"))
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def drop_closed(df: DataFrame, closed_statuses=CLOSED_STATUSES, keep_unknown: bool = False) -> DataFrame:
    """Drop closed places. A NULL status is dropped too unless ``keep_unknown``."""
    status = F.col("business_status")
    keep = ~status.isin(*closed_statuses)
    if keep_unknown:
        keep = status.isNull() | keep
    return df.where(keep)


def priority_tier(rating: Column, reviews: Column, rules: TierRules = TierRules()) -> Column:
    return (
        F.when(rating.isNull() | (reviews < rules.min_reviews), F.lit("LOW"))
        .when((rating >= rules.high_rating) & (reviews >= rules.high_reviews), F.lit("HIGH"))
        .when((rating >= rules.medium_rating) & (reviews >= rules.medium_reviews), F.lit("MEDIUM"))
        .when((rating >= rules.established_rating) & (reviews >= rules.established_reviews),
              F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def add_lead_flags(df: DataFrame, rules: TierRules = TierRules()) -> DataFrame:
    return df.withColumns({
        "has_phone": text.callable_phone(F.col("phone_clean")),
        "priority_tier": priority_tier(F.col("rating"), F.col("review_count"), rules),
    })


LEAD_COLUMNS = STAGED_COLUMNS + ["has_phone", "priority_tier"]


def build_leads(staged_with_raw: DataFrame, closed_statuses=CLOSED_STATUSES,
                keep_unknown: bool = False, rules: TierRules = TierRules()) -> DataFrame:
    """Newest row per place, then the closed filter, then flags (in that order,
    so a newer closed record removes the place)."""
    latest = latest_per_key(staged_with_raw, columns=STAGED_COLUMNS)
    return leads_from_latest(latest, closed_statuses, keep_unknown, rules)


def leads_from_latest(latest: DataFrame, closed_statuses=CLOSED_STATUSES,
                      keep_unknown: bool = False, rules: TierRules = TierRules()) -> DataFrame:
    """Leads from staged rows that are already one per place."""
    return add_lead_flags(drop_closed(latest, closed_statuses, keep_unknown), rules) \
        .select(*LEAD_COLUMNS)


def latest_documents(raw: DataFrame) -> DataFrame:
    """The newest landed document per place id (``raw_data, ingested_at``).

    Same pick as :func:`latest_per_key` on staged rows, made before staging:
    only the document text and its time travel through the shuffle, and the
    address and phone rules then run once per place instead of once per
    landed row.
    """
    keyed = raw.select(doc_field(parse_document(F.col("raw_data")), "place_id").alias("place_id"),
                       "raw_data", F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"))
    # The text is part of the sort key, so it travels once.
    key = newest_first_key(F.col("ingested_at"), F.col("raw_data"))
    picked = keyed.groupBy("place_id").agg(F.min(F.struct(key.alias("key"), "ingested_at")).alias("_r"))
    return picked.select(F.col("_r.key.k3").alias("raw_data"), "_r.ingested_at")


def leads_from_raw(raw: DataFrame, closed_statuses=CLOSED_STATUSES, keep_unknown: bool = False,
                   rules: TierRules = TierRules()) -> DataFrame:
    """Leads straight from landed documents: newest document per place, staged,
    then filtered and flagged. Equal to ``build_leads(stage_with_raw(raw))``."""
    return leads_from_latest(stage_places(latest_documents(raw)), closed_statuses, keep_unknown, rules)


def tier_pairs(raw: DataFrame, rules: TierRules = TierRules()) -> DataFrame:
    """Each distinct (rating, review count) pair of landed documents with its tier."""
    flat = flatten_places(raw).select("rating", "review_count")
    counted = flat.groupBy("rating", "review_count").agg(F.count(F.lit(1)).alias("documents"))
    return counted.select("rating", "review_count",
                          priority_tier(F.col("rating"), F.col("review_count"), rules)
                          .alias("priority_tier"), "documents")


# -- call list ---------------------------------------------------------------

CALL_COLUMNS = ["name", "area", "city", "business_type", "phone", "rating", "review_count",
                "priority_tier", "website", "google_maps_url"]


def call_order(nulls_last: bool = False) -> list[Column]:
    """HIGH, MEDIUM, then the rest; rating and reviews descending (NULL first
    unless ``nulls_last``); place id ascending, NULL last."""
    tier_rank = (F.when(F.col("priority_tier") == "HIGH", 1)
                 .when(F.col("priority_tier") == "MEDIUM", 2).otherwise(3))
    desc = F.desc_nulls_last if nulls_last else F.desc_nulls_first
    return [tier_rank.asc(), desc("rating"), desc("review_count"),
            F.col("place_id").asc_nulls_last()]


def callable_leads(leads: DataFrame) -> DataFrame:
    return leads.where(F.col("has_phone"))


def ranked_calls(leads: DataFrame, nulls_last: bool = False) -> DataFrame:
    """Callable leads with their ``place_id`` and 1-based call-list ``rank``."""
    calls = callable_leads(leads).select(
        "place_id", "name", "area", "city", "business_type",
        F.col("phone_clean").alias("phone"), "rating", "review_count", "priority_tier",
        "website", "google_maps_url")
    return global_rank(calls, call_order(nulls_last), "rank")


def call_list(leads: DataFrame, nulls_last: bool = False) -> DataFrame:
    """Callable leads with their 1-based call-list ``rank``."""
    return ranked_calls(leads, nulls_last).select("rank", *CALL_COLUMNS)


def top_per_group(calls: DataFrame, group: str = "area", k: int = 5) -> DataFrame:
    """The ``k`` lowest-ranked rows per group (``area_rank`` 1..k).

    The window has a rank filter, so Spark keeps only the top rows of each
    group on every task before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(F.col("rank").asc())
    return (calls.withColumn("area_rank", F.row_number().over(w).cast("int"))
            .where(F.col("area_rank") <= k)
            .select(group, "area_rank", "rank", "name", "phone", "priority_tier"))
