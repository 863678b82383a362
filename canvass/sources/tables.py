"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.session import spread, table_path

# Columns each input table must provide; reading selects exactly these, so
# the parquet scan prunes everything else.
TABLE_COLUMNS = {
    "search_seeds": ["seed_name", "lat", "lng", "rings"],
    "survey_areas": ["area_name", "ring"],
    "grid_cells": ["cell_id", "lat", "lng"],
    "archive_files": ["path", "cell_id", "business_type", "run_date", "written_at",
                      "size_bytes", "body"],
    "landed_places": ["raw_data", "ingested_at"],
}

_NTZ_COLUMNS = {"written_at", "ingested_at"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` (a folder of ``NAME.parquet``)."""
    return typed(spark.read.parquet(table_path(root, name)), name)


def typed(df: DataFrame, name: str) -> DataFrame:
    """The columns of an input table, with wall-clock times."""
    cols = TABLE_COLUMNS.get(name)
    if cols is None:
        return df
    return df.select(*[
        F.col(c).cast("timestamp_ntz").alias(c) if c in _NTZ_COLUMNS else F.col(c)
        for c in cols
    ])


def grid_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "grid_cells")


def archive_listing(spark: SparkSession, root: str) -> DataFrame:
    """The archive listing; file bodies are parsed per row, so small inputs
    are spread over all cores (see :func:`canvass.session.spread`)."""
    # A document that repeats a key is still a document; Spark rejects it by default.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spread(read_table(spark, root, "archive_files"))


def landed_places(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "landed_places"))


def search_seeds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_seeds")


def survey_areas(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "survey_areas")
