"""The raw search archive: one JSON array file per (cell, business type) search.

The archive can be given as a listing table (``path, cell_id, business_type,
run_date, written_at, size_bytes, body``) or read from a folder of files laid
out as ``raw/{run_date}/{run_id}/{cell_id}/{business_type}.json`` (see
:func:`read_archive_folder`). Operators here work on the listing form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.documents import doc_field, json_array
from canvass.session import durable

LISTING_COLUMNS = ["path", "cell_id", "business_type", "run_date", "written_at", "size_bytes"]

GOOD, EMPTY, BAD = "good", "empty", "bad"


def distinct_files(listing: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Listing rows once per path (repeated listing rows are exact copies).

    Only the requested columns travel through the shuffle, so deduplicating
    a listing for counts never moves file bodies.
    """
    cols = columns or LISTING_COLUMNS
    rest = [c for c in cols if c != "path"]
    return listing.groupBy("path").agg(*[F.first(c).alias(c) for c in rest]).select(*cols)


def file_states(listing: DataFrame) -> DataFrame:
    """One row per listing row with the body's shape: state and element count.

    ``state`` is ``good`` for a JSON array with elements, ``empty`` for ``[]``
    and ``bad`` for anything that is not a JSON array.
    """
    arr = json_array(F.col("body"))
    return listing.select(
        *[c for c in LISTING_COLUMNS if c in listing.columns],
        F.when(arr.isNull(), F.lit(BAD))
        .when(F.size(arr) == 0, F.lit(EMPTY))
        .otherwise(F.lit(GOOD)).alias("state"),
        F.coalesce(F.size(arr), F.lit(0)).cast("bigint").alias("n_docs"),
    )


def list_archive(listing: DataFrame) -> DataFrame:
    """Which (cell, type) files exist, once per path; contents are not read."""
    return distinct_files(listing.select(*LISTING_COLUMNS))


def file_summary(listing: DataFrame) -> DataFrame:
    """One row per distinct path: listing columns, ``state`` and ``n_docs``."""
    return distinct_files(file_states(listing), LISTING_COLUMNS + ["state", "n_docs"])


def quarantine_bad_files(listing: DataFrame) -> DataFrame:
    """Distinct files whose body is not a JSON array."""
    return (file_summary(listing).where(F.col("state") == BAD)
            .select("path", "cell_id", "business_type", "written_at", "size_bytes"))


def documents(listing: DataFrame, extra_fields: tuple[str, ...] = (),
              keep_text: bool = False) -> DataFrame:
    """One row per element of every good body, once per (path, position).

    Columns: the file's listing columns, ``position`` (0-based),
    ``place_id``, ``doc_business_type``, ``doc_cell_id``, ``rating``,
    ``review_count``, any ``extra_fields`` named in
    :data:`canvass.functions.documents.PLACE_FIELDS`, and with
    ``keep_text`` the element as compact JSON text in ``raw_data``.
    Fields are extracted before the deduplicating shuffle, so only the
    needed values move between executors.
    """
    exploded = listing.select(
        *[c for c in LISTING_COLUMNS if c in listing.columns],
        F.posexplode(json_array(F.col("body"))).alias("position", "doc"),
    )
    fields = [
        doc_field(F.col("doc"), "place_id").alias("place_id"),
        doc_field(F.col("doc"), "business_type").alias("doc_business_type"),
        doc_field(F.col("doc"), "cell_id").alias("doc_cell_id"),
        doc_field(F.col("doc"), "rating").alias("rating"),
        doc_field(F.col("doc"), "review_count").alias("review_count"),
    ] + [doc_field(F.col("doc"), f).alias(f) for f in extra_fields]
    if keep_text:
        fields.append(F.to_json(F.col("doc")).alias("raw_data"))
    parsed = exploded.select(*[c for c in exploded.columns if c != "doc"], *fields)
    return parsed.dropDuplicates(["path", "position"])


def parse_files(listing: DataFrame, extra_fields: tuple[str, ...] = (), keep_text: bool = False) -> DataFrame:
    """Parse every body once into file-level and element-level rows.

    One row per element of a good body, and one row with NULL ``position``
    for a file with no elements (``[]`` or a bad body). Every row carries the
    file's ``state`` and ``n_docs``; element rows carry the document fields
    of :func:`documents`. Split it with :func:`summary_of` and
    :func:`documents_of`.
    """
    cols = [c for c in LISTING_COLUMNS if c in listing.columns]
    with_arr = listing.select(*cols, json_array(F.col("body")).alias("_arr"))
    arr = F.col("_arr")
    shaped = with_arr.select(
        *cols,
        F.when(arr.isNull(), F.lit(BAD)).when(F.size(arr) == 0, F.lit(EMPTY))
        .otherwise(F.lit(GOOD)).alias("state"),
        F.coalesce(F.size(arr), F.lit(0)).cast("bigint").alias("n_docs"),
        F.posexplode_outer(arr).alias("position", "doc"))
    fields = [doc_field(F.col("doc"), f).alias(f) for f in
              ("place_id",)] + [
        doc_field(F.col("doc"), "business_type").alias("doc_business_type"),
        doc_field(F.col("doc"), "cell_id").alias("doc_cell_id"),
        doc_field(F.col("doc"), "rating").alias("rating"),
        doc_field(F.col("doc"), "review_count").alias("review_count"),
    ] + [doc_field(F.col("doc"), f).alias(f) for f in extra_fields]
    if keep_text:
        fields.append(F.to_json(F.col("doc")).alias("raw_data"))
    return shaped.select(*[c for c in shaped.columns if c != "doc"], *fields)


def parsed_once(listing: DataFrame) -> DataFrame:
    """:func:`parse_files` rows once per (path, position): one shuffle of
    extracted fields, after which file-level and document-level aggregates
    can be taken together. A file's first row (``position`` 0, or NULL for
    a file without elements) carries its state and element count."""
    parsed = parse_files(listing)
    return parsed.dropDuplicates(["path", "position"]).withColumn(
        "first_row", F.col("position").isNull() | (F.col("position") == 0))


def summary_of(parsed: DataFrame) -> DataFrame:
    """File summary (as :func:`file_summary`) from :func:`parse_files` rows."""
    first_rows = parsed.where(F.col("position").isNull() | (F.col("position") == 0))
    return distinct_files(first_rows, LISTING_COLUMNS + ["state", "n_docs"])


def documents_of(parsed: DataFrame) -> DataFrame:
    """Element rows (as :func:`documents`) from :func:`parse_files` rows."""
    return parsed.where(F.col("position").isNotNull()).drop("state", "n_docs") \
        .dropDuplicates(["path", "position"])


def read_archive(listing: DataFrame) -> DataFrame:
    """Place documents of good files with their file and position."""
    return documents(listing).select(
        "path",
        F.col("position").cast("int").alias("position"),
        "place_id",
        F.col("doc_business_type").alias("business_type"),
        F.col("doc_cell_id").alias("cell_id"),
        "rating",
        "review_count",
    )


_LAYOUT = (r"raw/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)/(?:cell_id=)?([^/]+)/"
           r"(?:([^/=]+)\.json|business_type=([^/]+)/part-[^/]+)$")


def archive_listing_of(files: DataFrame) -> DataFrame:
    """Listing rows from whole files read with ``_metadata``: columns ``value``,
    ``full_path``, ``mtime`` and ``file_size``. ``written_at`` is the
    modification time as a UTC wall-clock value. ``path`` is
    ``raw/{run_date}/{run_id}/{cell}/{type}.json``, also for files that Spark
    wrote as ``.../cell_id={cell}/business_type={type}/part-...``. Other files
    are skipped. Cells and types stay text."""
    def part(i: int) -> Column:
        return F.regexp_extract("full_path", _LAYOUT, i)

    def name(text: Column) -> Column:  # Spark escapes special characters in folder names
        escaped = F.col("full_path").contains("/business_type=")
        return F.when(escaped, F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))).otherwise(text)

    cell, kind = name(part(3)), name(F.concat(part(4), part(5)))
    return files.where(part(1) != "").select(
        F.concat(F.lit("raw/"), part(1), F.lit("/"), part(2), F.lit("/"), cell, F.lit("/"), kind,
                 F.lit(".json")).alias("path"),
        cell.alias("cell_id"),
        kind.alias("business_type"),
        F.to_date(part(1)).alias("run_date"),
        F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                           F.col("mtime").cast("timestamp_ntz")).alias("written_at"),
        F.col("file_size").cast("bigint").alias("size_bytes"),
        F.col("value").alias("body"),
    )


def read_archive_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read archive files from ``root`` into the listing form.

    Each file is read whole (``wholetext``), so an indented JSON array stays
    one value. ``written_at`` is the file's modification time; cell, type
    and run date come from the ``raw/{run_date}/{run_id}/{cell}/{type}.json``
    path.
    """
    files = (spark.read.option("recursiveFileLookup", "true")
             .text(root, wholetext=True)
             .select("value", F.col("_metadata.file_path").alias("full_path"),
                     F.col("_metadata.file_modification_time").alias("mtime"),
                     F.col("_metadata.file_size").alias("file_size")))
    return archive_listing_of(files)


# -- the format of replies ------------------------------------------------------------------

KINDS = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}


def reply_fields(listing: DataFrame) -> DataFrame:
    """Every field in the documents of good files, with the kinds of its values.

    Fields of inner objects count too, named by the path to them; what is in
    inner arrays does not. Goes one level deeper at a time, until no object is
    left. ``documents`` counts the elements with the field and kind, and the
    dates are those of their first and last files.
    """
    spark = listing.sparkSession
    files = listing.groupBy("path").agg(F.first("run_date").alias("run_date"), F.first("body").alias("body"))
    level = files.select("run_date", F.lit("").alias("within"), F.explode(json_array("body")).alias("doc"))
    counts = None
    while True:
        entries = level.lateralJoin(spark.tvf.variant_explode(F.col("doc").outer())).where("key IS NOT NULL")
        kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
        named = F.create_map(*(F.lit(x) for pair in KINDS.items() for x in pair))
        entries = durable(entries.select(
            "run_date", F.concat("within", "key").alias("field"), F.coalesce(named[kind], F.lit("number")).alias("value_type"),
            F.when(kind == "OBJECT", F.col("value")).alias("value")))
        found = entries.groupBy("field", "value_type").agg(
            F.count(F.lit(1)).alias("documents"), F.min("run_date").alias("first_date"), F.max("run_date").alias("last_date"))
        counts = found if counts is None else counts.unionByName(found)
        level = entries.where("value_type = 'object'").select("run_date", F.concat("field", F.lit(".")).alias("within"), F.col("value").alias("doc"))
        if level.isEmpty():
            break
    # A key that holds a dot can give the same name on two levels.
    return counts.groupBy("field", "value_type").agg(
        F.sum("documents").alias("documents"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
