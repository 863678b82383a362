"""Keep web records in an archive that stores equal payloads once.

A record of a WARC file is a header and a payload. The archive is a folder of
two tables: ``payloads`` holds the bytes of each distinct payload under their
SHA-256 digest, ``heads`` the exact header of every record with the digest of
its payload. A join gives back the records. Stored payloads are hashed again
whenever they are read, and a digest that does not match is an error.
"""

from __future__ import annotations

import datetime as dt
import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.copies import join_copies
from canvass.session import durable, table_path, work_dir

#: Shorter payloads are written again rather than referred to.
MIN_SHARED_BYTES = 100
#: Records joined with one copy of a payload when an archive is read.
PART_RECORDS = 1000
LINE = "\r\n"
PAGE_ID = "urn:x-page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FETCHED = dt.datetime(2026, 1, 1)


def payload_groups(records: DataFrame) -> DataFrame:
    """``payload_digest``, ``payload_bytes``, the smallest ``record_id`` and the
    number of records of each distinct payload."""
    return records.groupBy("payload_digest").agg(
        F.first("payload_bytes").alias("payload_bytes"), F.min("record_id").alias("first_id"),
        F.count(F.lit(1)).alias("copies"))


def store_records(records: DataFrame, folder: str, head: Column | None = None) -> None:
    """Write ``records`` as an archive into the new folder ``folder``.

    Uses the columns ``record_id``, ``payload`` (null: empty) and ``head``, the
    header before the payload. Instead of that column, an expression can make
    the header from the records' other columns and from ``payload_digest``,
    ``payload_bytes`` and ``first_id``, the smallest id with an equal payload;
    columns of these names and ``copies`` are replaced. Repeated rows are
    records of their own.
    """
    body = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    keyed = records.drop("payload_bytes", "first_id", "copies").withColumn("payload", body).withColumn(
        "payload_digest", F.sha2("payload", 256))
    narrow = keyed.withColumn("payload_bytes", F.octet_length("payload").cast("bigint")).drop("payload")
    groups = durable(payload_groups(narrow))
    parts = F.ceil(F.col("copies") / PART_RECORDS)
    joined = join_copies(narrow.drop("payload_bytes"), groups, "payload_digest", "copies", records.count())
    joined.select(
        "record_id", (F.col("head") if head is None else head).cast("binary").alias("head"), "payload_digest",
        F.pmod(F.xxhash64("record_id"), parts).cast("int").alias("part"),
    ).write.parquet(f"{folder}/heads")
    keyed.groupBy("payload_digest").agg(F.first("payload").alias("payload"), F.count(F.lit(1)).alias("copies")) \
        .select("payload_digest", "payload", parts.cast("int").alias("parts")) \
        .write.parquet(f"{folder}/payloads")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: ``record_id``, ``head``, ``payload``,
    ``payload_bytes`` and ``payload_digest``.

    Payloads travel only if the column ``payload`` is used.
    """
    digest = F.sha2("payload", 256)
    wrong = F.raise_error(F.concat(F.lit("damaged payload "), F.col("payload_digest")))
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        F.when(digest == F.col("payload_digest"), digest).otherwise(wrong).alias("payload_digest"),
        "payload", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return spark.read.parquet(f"{folder}/heads").join(payloads, ["payload_digest", "part"]).select(
        "record_id", "head", "payload", "payload_bytes", "payload_digest")


# -- web pages ---------------------------------------------------------------------

def is_revisit() -> Column:
    """Whether an earlier record has the same payload, and it is worth referring to."""
    return F.coalesce((F.col("payload_bytes") >= MIN_SHARED_BYTES)
                      & ~F.col("record_id").eqNullSafe(F.col("first_id")), F.lit(False))


def page_head(fetched: dt.datetime) -> Column:
    """WARC and HTTP header of a page with the columns ``record_id`` and ``url``."""
    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{LINE}{name}: "), value)

    reply = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8"),
                     field("Content-Length", F.col("payload_bytes")), F.lit(LINE * 2))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    name = F.concat(F.lit(f"<{PAGE_ID}"), F.coalesce(F.col("record_id").cast("string"), F.lit("")), F.lit(">"))
    revisit = F.concat(field("WARC-Refers-To", F.concat(F.lit(f"<{PAGE_ID}"), F.col("first_id"), F.lit(">"))),
                       field("WARC-Profile", F.lit(SAME_PAYLOAD)))
    block = F.octet_length(reply) + F.when(is_revisit(), 0).otherwise(F.col("payload_bytes"))
    return F.concat(
        F.lit("WARC/1.1"), field("WARC-Type", F.when(is_revisit(), "revisit").otherwise("response")),
        field("WARC-Record-ID", name), field("WARC-Date", F.lit(fetched.strftime("%Y-%m-%dT%H:%M:%SZ"))),
        F.coalesce(field("WARC-Target-URI", url), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        F.when(is_revisit(), revisit).otherwise(""),
        field("Content-Type", F.lit("application/http;msgtype=response")), field("Content-Length", block),
        F.lit(LINE * 2), reply)


def header_fields(head: Column) -> dict[str, Column]:
    """``record_type`` and ``refers_to`` (a page's id or null) as a page's header has them."""
    text = head.cast("string")
    refers = F.regexp_extract(text, rf"\r\nWARC-Refers-To: <{PAGE_ID}(-?[0-9]+)>\r\n", 1)
    return {"record_type": F.regexp_extract(text, r"^WARC/1\.1\r\nWARC-Type: ([a-z]+)", 1),
            "refers_to": F.when(refers != "", refers).cast("bigint")}


def store_pages(pages: DataFrame, folder: str, fetched: dt.datetime = FETCHED) -> None:
    """Archive ``pages (page_id, url, html)``. The smallest ``page_id`` of equal
    pages is a response, the others revisit it; short pages are all responses."""
    store_records(pages.select(F.col("page_id").cast("bigint").alias("record_id"), "url",
                               F.col("html").alias("payload")), folder, page_head(fetched))


# -- WARC files -----------------------------------------------------------------------

def write_warc(records: DataFrame, folder: str) -> None:
    """Write ``head`` and ``payload`` of records as WARC files into a new folder.
    Revisits get no payload, as their headers say."""
    revisit = F.col("head").cast("string").rlike(r"^WARC/[0-9.]+\r\n(?:.+\r\n)*?(?i:WARC-Type): *revisit\r\n")
    block = F.concat("head", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    # The text writer adds the two line ends that close a record, and keeps all bytes as they are.
    records.select(block.cast("string").alias("value")).write.option("lineSep", LINE * 2).text(folder)


def split_warc(data: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Header and payload of each record in a WARC file. HTTP headers belong to the header."""
    at = 0
    while at < len(data):
        block = data.index(b"\r\n\r\n", at) + 4
        end = block + int(re.search(rb"(?i)\r\nContent-Length:\s*(\d+)", data[at:block])[1])
        payload = block
        if data.startswith(b"HTTP/", block):
            payload = data.find(b"\r\n\r\n", block, end) + 4
            payload = end if payload < 4 else payload
        yield data[at:payload], data[payload:end]
        at = end + 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of WARC files, plain or gzipped: ``record_id`` (from the header),
    ``head`` and ``payload``. One task reads a file, which may have 2 GB at most."""
    def run(batches):
        for batch in batches:
            for data in batch.column("content"):
                data = data.as_py()
                data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
                for head, payload in split_warc(data):
                    name = re.search(rb"(?i)\r\nWARC-Record-ID:\s*<([^>]*)>", head)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name and name[1].decode()], pa.string()), pa.array([head], pa.binary()),
                         pa.array([payload], pa.binary())], names=["record_id", "head", "payload"])

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, "record_id string, head binary, payload binary")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, and report every record as read back."""
    folder = work_dir(spark, "pages")
    store_pages(spark.read.parquet(table_path(data_dir, "pages")), folder)
    records = read_records(spark, folder)
    fields = header_fields(F.col("head"))
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                          *(value.alias(name) for name, value in fields.items()))
