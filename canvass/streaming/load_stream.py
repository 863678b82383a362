"""Monitoring landed loads as their rows arrive.

Rows of one load share ``ingested_at`` and may arrive in any order and over
several micro-batches. The stream appends one narrow fact per row; the report
counts the facts when it is read, so nothing depends on when a row arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions.documents import doc_field, parse_document


def load_facts(stream: DataFrame) -> DataFrame:
    """Per landed row: its load, place id and a digest of its text."""
    doc = parse_document(F.col("raw_data"))
    return stream.where(F.col("ingested_at").isNotNull()).select(
        "ingested_at", doc_field(doc, "place_id").alias("place_id"),
        F.sha2("raw_data", 256).alias("digest"))


def load_report(facts: DataFrame) -> DataFrame:
    """Per load: rows, distinct places, documents without id, NULL rows and
    repeated rows (rows minus distinct rows)."""
    null = F.col("digest").isNull()
    return facts.groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("place_id").alias("distinct_places"),
        F.count_if(~null & F.col("place_id").isNull()).alias("no_id_rows"),
        F.count_if(null).alias("null_rows"),
        (F.count(F.lit(1)) - F.count_distinct(F.coalesce("digest", F.lit("")))).alias("repeated_rows"))
