"""Staging: flatten landed place documents into typed, cleaned columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions import text
from canvass.functions.documents import doc_field, parse_document

STAGED_COLUMNS = [
    "place_id", "name", "area", "city", "state", "pincode", "address", "phone",
    "phone_clean", "website", "google_maps_url", "rating", "review_count",
    "business_status", "latitude", "longitude", "business_type", "search_lat",
    "search_lng", "ingested_at",
]


def flatten_places(raw: DataFrame, raw_col: str = "raw_data", strict: bool = False) -> DataFrame:
    """Typed document fields plus ``raw_data`` text and ``ingested_at``.

    NULL ``raw_data`` gives NULL fields; one row per input row.
    """
    doc = parse_document(F.col(raw_col))
    names = ["place_id", "name", "address", "phone", "website", "google_maps_url", "rating",
             "review_count", "business_status", "latitude", "longitude", "business_type",
             "search_lat", "search_lng", "cell_id"]
    return raw.select(
        *[doc_field(doc, n, strict).alias(n) for n in names],
        F.col(raw_col).alias("raw_data"),
        F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
    )


def parse_address(df: DataFrame, col: str = "address",
                  descriptors=text.STREET_DESCRIPTORS, full_state: bool = False) -> DataFrame:
    """Add ``area``, ``city`` and ``state`` parsed from the right of the address.

    By default ``state`` is the first space-separated token of the untrimmed
    second part from the right, which is ``''`` for a normal address;
    ``full_state=True`` keeps multi-word names and drops the postal code.
    """
    a = F.col(col)
    return df.withColumns({
        "area": text.area_of(a, descriptors),
        "city": text.city_of(a),
        "state": text.full_state_of(a) if full_state else text.state_of(a),
    })


def extract_pincode(df: DataFrame, col: str = "address") -> DataFrame:
    return df.withColumn("pincode", text.pincode_of(F.col(col)))


def clean_phone(df: DataFrame, col: str = "phone") -> DataFrame:
    return df.withColumn("phone_clean", text.clean_phone(F.col(col)))


def stage_with_raw(raw: DataFrame, strict: bool = False, full_state: bool = False) -> DataFrame:
    """Staged columns plus ``raw_data`` and ``cell_id`` (for tie-breaks and lineage)."""
    flat = flatten_places(raw, strict=strict)
    staged = (parse_address(flat, full_state=full_state)
              .transform(extract_pincode).transform(clean_phone))
    return staged.select(*STAGED_COLUMNS, "raw_data", "cell_id")


def stage_places(raw: DataFrame, strict: bool = False, full_state: bool = False) -> DataFrame:
    """The 20 staged columns, one row per landed row (repeats kept)."""
    return stage_with_raw(raw, strict, full_state).select(*STAGED_COLUMNS)


def distinct_values(raw: DataFrame, field: str) -> DataFrame:
    """Distinct non-NULL values of one document field of landed rows."""
    doc = parse_document(F.col("raw_data"))
    return (raw.select(doc_field(doc, field).alias(field))
            .where(F.col(field).isNotNull()).distinct())


def address_parts(raw: DataFrame) -> DataFrame:
    """Each distinct address with area, city, state and its number of parts."""
    addrs = distinct_values(raw, "address")
    a = F.col("address")
    return addrs.select(
        "address",
        text.area_of(a).alias("area"),
        text.city_of(a).alias("city"),
        text.state_of(a).alias("state"),
        F.size(F.split(a, ",", -1)).cast("int").alias("parts"),
    )


def address_pincodes(raw: DataFrame) -> DataFrame:
    addrs = distinct_values(raw, "address")
    return addrs.select("address", text.pincode_of(F.col("address")).alias("pincode"))


def address_full_states(raw: DataFrame) -> DataFrame:
    addrs = distinct_values(raw, "address")
    return addrs.select("address", text.full_state_of(F.col("address")).alias("state"))


def phone_checks(raw: DataFrame) -> DataFrame:
    """Each distinct phone: cleaned form, callable flag and format check."""
    phones = distinct_values(raw, "phone")
    pc = text.clean_phone(F.col("phone"))
    return phones.select(
        "phone",
        pc.alias("phone_clean"),
        text.callable_phone(pc).alias("has_phone"),
        text.well_formed_phone(pc).alias("well_formed"),
    )
