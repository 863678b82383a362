"""Following archive files as they arrive.

The arriving files form a stream of listing rows (``path, cell_id,
business_type, run_date, written_at, size_bytes, body``), for example from
:func:`canvass.sources.archive.read_archive_folder` used as a stream, or a
listing table replayed in ``written_at`` order.

* :func:`archive_folder_stream` reads the files themselves as they land.
* :func:`file_facts` turns each arriving file into one fact row (state,
  document count, lateness), appended to a table of facts.
* :func:`arrival_counts` over the distinct facts counts per run day and
  business type (late files count for their own run day).
* :func:`first_sightings` keeps per-place state: the earliest file that
  showed each place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions.documents import doc_field, json_array
from canvass.functions.numeric import hours_between
from canvass.sources import archive as A
from canvass.streaming.runner import ANY_AGE


def archive_folder_stream(spark, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of listing rows over archive files landing in ``folder``
    (``raw/{run_date}/{run_id}/{cell}/{type}.json``), each file read whole."""
    reader = spark.readStream.options(recursiveFileLookup="true", **ANY_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = reader.text(folder, wholetext=True).select(
        "value", F.col("_metadata.file_path").alias("full_path"),
        F.col("_metadata.file_modification_time").alias("mtime"),
        F.col("_metadata.file_size").alias("file_size"))
    return A.archive_listing_of(files)


def _late(run_date, written_at):
    next_day = F.date_add(run_date, 1).cast("timestamp_ntz")
    return written_at >= next_day


def file_facts(stream: DataFrame) -> DataFrame:
    """One fact row per arriving listing row.

    A path listed again gives the same facts again; :func:`distinct_facts`
    drops the repeats when the facts are read. So the stream keeps no state
    that could expire, and a file may arrive however late.
    """
    hours = hours_between(F.col("run_date").cast("timestamp_ntz"), F.col("written_at"))
    return A.file_states(stream).select(
        *A.LISTING_COLUMNS, "state", "n_docs",
        _late(F.col("run_date"), F.col("written_at")).alias("late"),
        hours.alias("delay_hours"))


def distinct_facts(facts: DataFrame) -> DataFrame:
    """One fact row per path."""
    return facts.dropDuplicates(["path"])


def arrival_counts(facts: DataFrame) -> DataFrame:
    """Per (run_date, business_type) counts over file facts; late files count
    toward their own run date."""
    return facts.groupBy("run_date", "business_type").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("state") == A.EMPTY).alias("empty_files"),
        F.count_if(F.col("state") == A.BAD).alias("bad_files"),
        F.coalesce(F.sum("n_docs"), F.lit(0)).cast("bigint").alias("documents"),
        F.count_if(F.col("late")).alias("late_files"))


def late_files(facts: DataFrame) -> DataFrame:
    """Files written on or after the day after their run date."""
    return facts.where(F.col("late")).select(
        "path", "cell_id", "business_type", "run_date", "written_at", "delay_hours")


SIGHTING_FIELDS = ["written_at", "path", "position", "doc_cell_id", "doc_business_type"]


def first_sightings(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per place id, the earliest (written_at, path,
    position) document seen so far. Order of arrival does not matter: a file
    arriving late but written earlier still wins."""
    docs = _stream_documents(stream)
    return docs.where(F.col("place_id").isNotNull()).groupBy("place_id").agg(
        F.min(F.struct(*SIGHTING_FIELDS)).alias("first"))


def _stream_documents(stream: DataFrame) -> DataFrame:
    exploded = stream.select("path", "written_at",
                             F.posexplode(json_array(F.col("body"))).alias("position", "doc"))
    return exploded.select(
        "path", "written_at", "position",
        doc_field(F.col("doc"), "place_id").alias("place_id"),
        doc_field(F.col("doc"), "cell_id").alias("doc_cell_id"),
        doc_field(F.col("doc"), "business_type").alias("doc_business_type"))


def resolve_sightings(updates: DataFrame) -> DataFrame:
    """Fold the update log of :func:`first_sightings` into one row per place."""
    best = updates.groupBy("place_id").agg(F.min("first").alias("f"))
    return best.select(
        "place_id",
        F.col("f.written_at").alias("first_seen_at"),
        F.col("f.path").alias("first_path"),
        F.col("f.doc_cell_id").alias("first_cell_id"),
        F.col("f.doc_business_type").alias("first_business_type"))
