"""CSV export of the call list: one file per date."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_END = "\r\n"


def csv_line(columns: list[str]) -> Column:
    """A row as one line of CSV. Fields with commas, quotes or line breaks are
    quoted, with quotes doubled; NULL is an empty field; every character of a
    field stays as it is. (Spark's own CSV writer changes line breaks inside
    fields to the line end of the file.)"""
    def field(name: str) -> Column:
        text = F.coalesce(F.col(name).cast("string"), F.lit(""))
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.rlike('[",\\r\\n]'), quoted).otherwise(text)

    return F.concat_ws(",", *map(field, columns))


def append_files(spark: SparkSession, fs, first, others: list):
    """One file with the contents of ``first`` and ``others``; returns its path.

    A file system that can, such as HDFS, joins the files without moving their
    bytes. Others are copied one after the other through a small buffer.
    """
    if not others:
        return first
    jvm = spark.sparkContext._jvm
    sources = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(others))
    for i, other in enumerate(others):
        sources[i] = other
    try:
        fs.concat(first, sources)
        return first
    except UnsupportedOperationException:
        pass
    joined = jvm.org.apache.hadoop.fs.Path(first.getParent(), "joined.csv")
    out = fs.create(joined, True)
    for part in [first, *others]:
        stream = fs.open(part)
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 1 << 20, False)
        stream.close()
    out.close()
    return joined


def export_csv(rows: DataFrame, root: str, date: dt.date | None = None,
               sort_by: str | None = None) -> str:
    """Write ``rows`` as ``{root}/exports/{date}/leads.csv`` and return the path.

    The rows are written as many parts at once into a fresh staging folder.
    The parts, in order, become one file that is then renamed over the target,
    so a rerun for the same date replaces the file in one step. ``sort_by``
    names a column giving the row order; it is not written.
    """
    spark = rows.sparkSession
    day = (date or dt.date.today()).isoformat()
    folder = f"{root.rstrip('/')}/exports/{day}"
    staging = f"{folder}/_staging-{uuid.uuid4().hex[:12]}"
    out = rows
    if sort_by:
        out = rows.repartitionByRange(sort_by).sortWithinPartitions(sort_by).drop(sort_by)
    out.select(csv_line(out.columns).alias("value")).write.option("lineSep", LINE_END).text(staging)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    staging_path = jvm.org.apache.hadoop.fs.Path(staging)
    fs = staging_path.getFileSystem(conf)
    parts = sorted((s.getPath() for s in fs.listStatus(staging_path)
                    if s.getPath().getName().startswith("part-") and s.getLen()), key=lambda p: p.getName())
    target = jvm.org.apache.hadoop.fs.Path(f"{folder}/leads.csv")
    whole = jvm.org.apache.hadoop.fs.Path(f"{staging}/whole.csv")
    stream = fs.create(whole, True)
    stream.write(bytearray((",".join(out.columns) + LINE_END).encode("utf-8")))
    stream.close()
    whole = append_files(spark, fs, whole, parts)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    rename_opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_opts[0] = overwrite
    fc.rename(whole, target, rename_opts)
    fs.delete(staging_path, True)
    return target.toString()
