"""Export the call list although some leads are faulty: set those aside first."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.operators import leads as L
from canvass.operators import quality as Q
from canvass.operators import staging as S
from canvass.session import durable
from canvass.sources.export import export_csv
from canvass.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)


@dataclass
class QuarantineRun:
    judged: DataFrame  # all leads, with `failed_checks` (null: accepted)
    calls: DataFrame  # accepted callable leads with their place id and rank
    export_path: str | None  # none if a check of the whole table failed


def quarantine_and_export(leads: DataFrame, root: str, date: dt.date) -> QuarantineRun:
    """Export the call list of the leads that break no check of their own.

    The others go to the quarantine table under ``root`` with the names of
    their failed checks. The accepted ones still have to pass both suites as a
    whole, or nothing is exported.
    """
    judged = durable(leads.withColumn("failed_checks", Q.failed_checks(Q.staging_suite() + Q.leads_suite())))
    SnapshotTable(leads.sparkSession, f"{root}/quarantine").write(judged.where("failed_checks IS NOT NULL"))
    accepted = judged.where("failed_checks IS NULL").drop("failed_checks")
    calls = durable(L.ranked_calls(accepted))
    try:
        Q.enforce(Q.validate_staging(accepted.select(*S.STAGED_COLUMNS)))
        Q.enforce(Q.validate_leads(accepted))
    except Q.QualityGateError as err:
        log.warning("no call list for %s: %s", date, err)
        return QuarantineRun(judged, calls, None)
    return QuarantineRun(judged, calls, export_csv(calls.select("rank", *L.CALL_COLUMNS), root, date, sort_by="rank"))


def judged_leads(run: QuarantineRun) -> DataFrame:
    """``place_id``, ``failed_checks`` and ``call_rank`` of every lead."""
    ranks = run.calls.select("place_id", F.col("rank").alias("call_rank"))
    return run.judged.join(ranks, "place_id", "left").select("place_id", "failed_checks", "call_rank")
