"""The daily lead run: plan, load, gate, publish, gate, export.

Steps, in order, stopping at the first failed gate:

1. plan the pending (cell, type) searches and hand them to the search job;
2. load archive files not loaded before into the raw place table;
3. gate the raw layer;
4. stage the raw places and gate the staging layer;
5. publish leads and both marts (they stay published even if step 6 fails);
6. gate the leads layer;
7. export the call list for the run date.

A run that finishes, or that a gate stops, notes which version of the raw
table it dealt with. Without new files since then the next run changes no
table: it reports ``no new data``, or ``searches pending`` if there are any.
A run that broke off left no note, so the next one does all steps after
loading again.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.operators import leads as L
from canvass.operators import quality as Q
from canvass.operators import search
from canvass.operators import staging as S
from canvass.plans.ingest import ArchiveLoader
from canvass.plans.publish import publish_layers
from canvass.session import durable
from canvass.sources.export import export_csv
from canvass.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)

CALL_SCHEMA = ("rank bigint, name string, area string, city string, business_type string, "
               "phone string, rating double, review_count bigint, priority_tier string, "
               "website string, google_maps_url string")


@dataclass
class DailyRun:
    status: str         # "exported", "no new data", "searches pending" or "stopped at <gate>"
    pending_searches: int = 0
    new_files: int = 0
    checks: list = field(default_factory=list)
    export_path: str | None = None
    calls: DataFrame | None = None


def run_daily(cells: DataFrame, listing: DataFrame, root: str, now: dt.datetime,
              date: dt.date) -> DailyRun:
    spark = cells.sparkSession
    root = root.rstrip("/")
    plan = durable(search.plan_crawl(cells, listing))
    pending = plan.count()
    loader = ArchiveLoader(spark, f"{root}/raw")
    report = loader.load(listing, now)
    run = DailyRun("running", pending, report.new_files)
    empty = spark.createDataFrame([], CALL_SCHEMA)
    dealt_with = SnapshotTable(spark, f"{root}/dealt_with")
    version = loader.state.latest()
    last = dealt_with.read()
    if version is None or last is not None and last.first()["raw_version"] == version:
        known = SnapshotTable(spark, f"{root}/crawl_plan").read()
        if pending and (known is None or plan.exceptAll(known).limit(1).count()):
            SnapshotTable(spark, f"{root}/crawl_plan").write(plan)
        run.status, run.calls = "searches pending" if pending else "no new data", empty
        return run

    def finish(status: str, calls: DataFrame) -> DailyRun:
        dealt_with.write(spark.createDataFrame([(version, status)], "raw_version bigint, status string"))
        run.status, run.calls = status, calls
        return run

    if pending:
        SnapshotTable(spark, f"{root}/crawl_plan").write(plan)
    raw = loader.places().select("raw_data", "ingested_at")
    gates = [("raw", lambda: Q.validate_raw(raw, now))]
    staged_with_raw = S.stage_with_raw(raw)
    gates.append(("staging", lambda: Q.validate_staging(staged_with_raw.select(*S.STAGED_COLUMNS))))
    for name, suite in gates:
        try:
            run.checks += Q.enforce(suite())
        except Q.QualityGateError as err:
            log.warning("daily run stopped at the %s gate: %s", name, err)
            return finish(f"stopped at {name}", empty)
    published = publish_layers(raw, f"{root}/prod")
    try:
        run.checks += Q.enforce(Q.validate_leads(published.leads))
    except Q.QualityGateError as err:
        log.warning("daily run stopped at the leads gate: %s", err)
        return finish("stopped at leads", empty)
    calls = SnapshotTable(spark, f"{root}/calls/{date.isoformat()}")
    calls.write(L.call_list(published.leads))
    ranked = calls.read()
    run.export_path = export_csv(ranked, root, date, sort_by="rank")
    return finish("exported", ranked.select(*[c.split()[0] for c in CALL_SCHEMA.split(", ")]))
