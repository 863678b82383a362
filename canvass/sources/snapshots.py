"""Versioned tables: every write is a new complete version folder.

A table lives in ``root/v=NNNNNNNNNNNN/``. Spark's committer writes
``_SUCCESS`` only after all files of a version are in place, so readers take
the newest version holding ``_SUCCESS`` and never see a half-written table.
A version is never overwritten, so a job may read the current version while
writing the next one. Works on any Hadoop-compatible file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="
_WIDTH = 12


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


class SnapshotTable:
    """A parquet table published as numbered, immutable versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        fs, p = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        jvm = self.spark.sparkContext._jvm
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX):
                success = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(success):
                    out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def _version_path(self, v: int) -> str:
        return f"{self.root}/{_PREFIX}{v:0{_WIDTH}d}"

    def latest_version(self) -> int | None:
        vs = self.versions()
        return vs[-1] if vs else None

    def exists(self) -> bool:
        return self.latest_version() is not None

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(self._version_path(v))

    def write(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number.

        A version number is never reused: an interrupted write leaves an
        incomplete folder that readers skip, and the next write takes a
        higher number.
        """
        fs, p = _fs(self.spark, self.root)
        taken = [-1]
        if fs.exists(p):
            for status in fs.listStatus(p):
                name = status.getPath().getName()
                if name.startswith(_PREFIX):
                    taken.append(int(name[len(_PREFIX):]))
        v = max(taken) + 1
        df.write.parquet(self._version_path(v))
        return v
