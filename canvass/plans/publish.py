"""Publishing the staging view and the prod tables.

Staging is a temporary view (recomputed on read); the leads table and the
two marts are rebuilt whole and written as new versions, so a reader never
sees a half-written table and no path is overwritten while it is read. The
marts are computed from the written leads table, not from staging again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.operators import leads as L
from canvass.operators import marts as M
from canvass.operators import staging as S
from canvass.sources.snapshots import SnapshotTable

LAYERS = ("stg_places", "leads", "leads_by_area", "coverage_stats")


@dataclass
class Published:
    staged: DataFrame
    leads: DataFrame
    leads_by_area: DataFrame
    coverage_stats: DataFrame

    def counts(self, spark: SparkSession) -> DataFrame:
        rows = [("stg_places", self.staged.count()), ("leads", self.leads.count()),
                ("leads_by_area", self.leads_by_area.count()),
                ("coverage_stats", self.coverage_stats.count())]
        return spark.createDataFrame(rows, "layer string, row_count bigint")


def publish_layers(raw: DataFrame, root: str, view_name: str = "stg_places") -> Published:
    """Stage ``raw`` (``raw_data, ingested_at``) as a view and rebuild the prod tables."""
    spark = raw.sparkSession
    staged_with_raw = S.stage_with_raw(raw)
    staged = staged_with_raw.select(*S.STAGED_COLUMNS)
    staged.createOrReplaceTempView(view_name)
    leads_table = SnapshotTable(spark, f"{root}/leads")
    leads_table.write(L.leads_from_raw(raw))
    leads = leads_table.read()
    area_table = SnapshotTable(spark, f"{root}/leads_by_area")
    area_table.write(M.leads_by_area(leads))
    coverage_table = SnapshotTable(spark, f"{root}/coverage_stats")
    coverage_table.write(M.coverage_stats(leads))
    return Published(spark.table(view_name), leads, area_table.read(), coverage_table.read())
