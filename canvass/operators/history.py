"""Operators over the load history of landed place documents.

Landed rows are append-only: one row per document per daily load, stamped
with the load's ``ingested_at``. These operators look back across loads.
Per-place work is written as grouped aggregates (``min_by`` / ``max``) that
combine on the map side, so popular places that recur in every load never
pile up in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.functions.documents import doc_field, parse_document
from canvass.functions.numeric import hours_between, newest_first_key, ntz_micros, wall_clock
from canvass.operators import leads as L
from canvass.operators import staging as S

OPEN_STATUS = "OPERATIONAL"
CLOSED_STATUSES = ("CLOSED_PERMANENTLY", "PERMANENTLY_CLOSED", "CLOSED_TEMPORARILY")


def _lit_ts(value: dt.datetime):
    return wall_clock(value)


def leads_as_of(raw: DataFrame, as_of: dt.datetime, **lead_options) -> DataFrame:
    """The leads as they stood at ``as_of``: only rows loaded at or before it."""
    past = raw.where(F.col("ingested_at") <= _lit_ts(as_of))
    return L.leads_from_raw(past, **lead_options)


def call_list_delta(raw: DataFrame, t1: dt.datetime, t2: dt.datetime) -> DataFrame:
    """Places entering or leaving the callable leads between ``t1`` and ``t2``,
    or changing tier while callable at both."""
    def callable_at(t, tier):
        leads = leads_as_of(raw, t)
        return (leads.where(F.col("has_phone") & F.col("place_id").isNotNull())
                .select("place_id", F.col("priority_tier").alias(tier)))

    both = callable_at(t1, "tier_before").join(callable_at(t2, "tier_after"), "place_id", "full")
    change = (F.when(F.col("tier_before").isNull(), F.lit("added"))
              .when(F.col("tier_after").isNull(), F.lit("removed"))
              .when(F.col("tier_before") != F.col("tier_after"), F.lit("tier_changed")))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("place_id", "change", "tier_before", "tier_after"))


def _known_rows(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("place_id").isNotNull() & F.col("ingested_at").isNotNull())


CHANGE_FIELDS = ("rating", "review_count", "business_status", "phone_clean")


def place_change_log(staged: DataFrame, fields=CHANGE_FIELDS) -> DataFrame:
    """One row per field that changed between a place's consecutive loads.

    Each (place, load) is first reduced to one row (the smallest document
    text), so the window only sees one row per place and load.
    """
    rows = _known_rows(staged)
    per_load = rows.groupBy("place_id", "ingested_at").agg(
        F.min_by(F.struct(*[F.col(f) for f in fields]),
                 F.struct(F.col("raw_data").isNull(), F.col("raw_data"))).alias("_v"))
    w = Window.partitionBy("place_id").orderBy("ingested_at")
    with_prev = per_load.select(
        "place_id", "ingested_at", "_v", F.lag("_v").over(w).alias("_p"),
        F.row_number().over(w).alias("_n"))
    changes = F.array(*[
        F.struct(F.lit(f).alias("field"),
                 F.col(f"_p.{f}").cast("string").alias("old_value"),
                 F.col(f"_v.{f}").cast("string").alias("new_value"),
                 (~F.col(f"_p.{f}").eqNullSafe(F.col(f"_v.{f}"))).alias("changed"))
        for f in fields])
    exploded = with_prev.where(F.col("_n") > 1).select(
        "place_id", F.col("ingested_at").alias("changed_at"), F.explode(changes).alias("c"))
    return exploded.where(F.col("c.changed")).select(
        "place_id", "changed_at", "c.field", "c.old_value", "c.new_value")


def new_leads_by_day(staged: DataFrame) -> DataFrame:
    """Places first seen per load day and type, with the running total over all types."""
    rows = _known_rows(staged)
    first = rows.groupBy("place_id").agg(
        F.min_by(F.struct("ingested_at", "business_type"),
                 F.struct("ingested_at", F.col("raw_data").isNull(), "raw_data")).alias("_f"))
    days = first.select(F.to_date("_f.ingested_at").alias("load_date"),
                        F.col("_f.business_type").alias("business_type"))
    per_day_type = days.groupBy("load_date", "business_type").agg(
        F.count(F.lit(1)).alias("new_places"))
    per_day = per_day_type.groupBy("load_date").agg(F.sum("new_places").alias("_day"))
    running = per_day.select(
        "load_date",
        F.sum("_day").over(Window.orderBy("load_date")
                           .rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_places"))
    return per_day_type.join(running, "load_date").select(
        "load_date", "business_type", "new_places",
        F.col("cumulative_places").cast("bigint").alias("cumulative_places"))


def closed_leads(staged: DataFrame) -> DataFrame:
    """Places whose newest row says closed and that were open on an earlier load."""
    rows = _known_rows(staged)
    per_place = rows.groupBy("place_id").agg(
        F.min_by(F.struct("name", "business_status", "ingested_at"),
                 newest_first_key(F.col("ingested_at"), F.col("raw_data"))).alias("_n"),
        F.max(F.when(F.col("business_status") == OPEN_STATUS, F.col("ingested_at")))
        .alias("last_open_at"),
        F.min(F.when(F.col("business_status") == OPEN_STATUS, F.col("ingested_at")))
        .alias("_first_open"),
    )
    closed = per_place.where(
        F.col("_n.business_status").isin(*CLOSED_STATUSES)
        & (F.col("_first_open") < F.col("_n.ingested_at")))
    candidates = closed.select("place_id", "last_open_at")
    seen = (rows.select("place_id", "ingested_at", "business_status")
            .join(candidates, "place_id")
            .where((F.col("ingested_at") > F.col("last_open_at"))
                   & F.col("business_status").isNotNull()
                   & (F.col("business_status") != OPEN_STATUS))
            .groupBy("place_id").agg(F.min("ingested_at").alias("closed_seen_at")))
    return closed.join(seen, "place_id", "left").select(
        "place_id", F.col("_n.name").alias("name"), F.col("_n.business_status").alias("status"),
        "last_open_at", "closed_seen_at")


def stale_places(staged: DataFrame, now: dt.datetime, max_age_days: int = 90) -> DataFrame:
    """Places whose last sighting is more than ``max_age_days`` before ``now``."""
    rows = _known_rows(staged)
    per_place = rows.groupBy("place_id").agg(
        F.max("ingested_at").alias("last_seen"),
        F.min_by(F.col("cell_id"),
                 F.struct(-ntz_micros(F.col("ingested_at")), F.col("cell_id").isNull(),
                          F.col("cell_id"))).alias("cell_id"))
    cutoff = _lit_ts(now) - F.make_dt_interval(F.lit(max_age_days))
    stale = per_place.where(F.col("last_seen") < cutoff)
    days = F.floor(hours_between(F.col("last_seen"), _lit_ts(now)) / F.lit(24.0)).cast("int")
    return stale.select("place_id", "last_seen", "cell_id", days.alias("days_since"))


# -- merging loads into the raw place table --------------------------------------

def document_ids(raw: DataFrame) -> DataFrame:
    """Landed rows with the document's top-level id as ``place_id``."""
    doc = parse_document(F.col("raw_data"))
    return raw.select(doc_field(doc, "place_id").alias("place_id"), "raw_data",
                      F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"))


def replay_loads(raw: DataFrame) -> DataFrame:
    """The raw place table after merging every load in time order.

    Merging loads one after another (each load reduced to one document per
    id, keeping the smallest text; matched ids take the newer document and
    time) has a closed form: per id, the smallest text of the newest load
    holding it. Rows without an id never match, so every load holding any
    adds one such row with its smallest text. Computing that form directly
    replaces a sequence of full-table merges with one aggregation.
    """
    rows = document_ids(raw).where(F.col("ingested_at").isNotNull())
    keyed = (rows.where(F.col("place_id").isNotNull())
             .groupBy("place_id").agg(F.min(F.struct(
                 newest_first_key(F.col("ingested_at"), F.col("raw_data")).alias("key"), "ingested_at"))
                 .alias("_r"))
             .select("place_id", F.col("_r.key.k3").alias("raw_data"), "_r.ingested_at"))
    unkeyed = (rows.where(F.col("place_id").isNull())
               .groupBy("ingested_at").agg(
                   F.min_by(F.col("raw_data"),
                            F.struct(F.col("raw_data").isNull(), F.col("raw_data"))).alias("raw_data"))
               .select(F.lit(None).cast("string").alias("place_id"), "raw_data", "ingested_at"))
    return keyed.unionByName(unkeyed)


def merge_load(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge one load (``place_id, raw_data, ingested_at``) into the raw table.

    The batch is reduced to one row per id (smallest text); matched ids take
    the batch row, new ids are inserted, other rows stay. A batch with rows
    without an id adds one such row for its load. Merging a load again changes
    nothing.
    """
    reduced = batch.groupBy("place_id").agg(
        F.min(F.struct(F.col("raw_data").isNull().alias("null"), "raw_data", "ingested_at")).alias("_r")
    ).select("place_id", "_r.raw_data", "_r.ingested_at")
    loaded = reduced.select(F.col("place_id").alias("_id"), F.col("ingested_at").alias("_at"))
    same = F.col("place_id").eqNullSafe(F.col("_id")) \
        & (F.col("place_id").isNotNull() | F.col("ingested_at").eqNullSafe(F.col("_at")))
    return target.join(loaded, same, "left_anti").unionByName(reduced)


# -- correcting the raw place table ---------------------------------------------------

def undo_loads(raw: DataFrame, start: dt.datetime, end: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The raw place table without the loads from ``start`` up to ``end``, and what changes.

    Places whose document came from such a load get the newest one of the
    other loads ('restored'), or leave the table ('removed').
    """
    bad = (F.col("ingested_at") >= _lit_ts(start)) & (F.col("ingested_at") < _lit_ts(end))
    after = replay_loads(raw.where(~bad))
    undone = replay_loads(raw).where(bad & F.col("place_id").isNotNull()).select(
        "place_id", F.col("ingested_at").alias("undone_at"))
    restored = after.select("place_id", F.col("ingested_at").alias("restored_at"), "raw_data")
    changes = undone.join(restored, "place_id", "left").select(
        "place_id", F.when(F.col("restored_at").isNull(), "removed").otherwise("restored").alias("change"),
        "undone_at", "restored_at", "raw_data")
    return after, changes


def outdated_places(table: DataFrame, archived: DataFrame) -> DataFrame:
    """Places that the raw place table lacks, or has older than the archive.

    ``archived`` has each place's newest document in the archive, with its
    ``path`` and ``written_at``; the result keeps its ``raw_data``.
    """
    loaded = table.where(F.col("place_id").isNotNull()).select("place_id", F.col("ingested_at").alias("loaded_at"))
    late = F.col("loaded_at").isNull() | (F.col("loaded_at") < F.col("written_at"))
    return archived.join(loaded, "place_id", "left").where(late).select(
        "place_id", F.when(F.col("loaded_at").isNull(), "missing").otherwise("outdated").alias("problem"),
        "path", "written_at", "loaded_at", "raw_data")
