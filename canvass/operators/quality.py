"""Data-quality rules, suites per layer, and the gate that stops a run.

A rule turns a table into one measured value and a pass/fail outcome.
:func:`run_checks` evaluates a whole suite in one aggregate pass (plus one
grouped pass per duplicate rule) and returns rows
``(table, check, value, outcome)``. :func:`enforce` collects those few rows,
reports all of them, then raises when any failed.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.numeric import hours_between, wall_clock
from canvass.functions.text import STREET_DESCRIPTORS

log = logging.getLogger(__name__)

RESULT_SCHEMA = "table string, check string, value double, outcome string"


class QualityGateError(RuntimeError):
    """Raised by :func:`enforce` when a suite has failing checks."""

    def __init__(self, table: str, failures: list[tuple]):
        self.table = table
        self.failures = failures
        super().__init__(f"{table}: {len(failures)} check(s) failed: "
                         + ", ".join(f"{c}={v}" for c, v in failures))


@dataclass(frozen=True)
class Rule:
    """A named metric and its pass condition.

    ``metric`` builds an aggregate expression over the table; ``passes``
    turns the measured value into a boolean (a NULL value fails).
    ``grouped`` rules are measured by counting repeated values of a column.
    ``broken`` tells for rules on single rows whether a row breaks them.
    """

    name: str
    metric: Callable[[], Column] | None
    passes: Callable[[Column], Column]
    grouped_column: str | None = field(default=None)
    broken: Callable[[], Column] | None = field(default=None)


def row_rule(name: str, broken: Callable[[], Column]) -> Rule:
    """A rule that no row may break; its metric counts the rows that do."""
    return Rule(name, lambda: F.count_if(broken()), _zero, broken=broken)


def _zero(v: Column) -> Column:
    return v == 0


def row_count(name: str = "row_count") -> Rule:
    return Rule(name, lambda: F.count(F.lit(1)), lambda v: v > 0)


def missing(col: str, name: str | None = None) -> Rule:
    """Rows where ``col`` is NULL (an empty string is not missing)."""
    return row_rule(name or f"missing_{col}", lambda: F.col(col).isNull())


def duplicates(col: str, name: str | None = None) -> Rule:
    """Distinct non-NULL values of ``col`` found on more than one row."""
    return Rule(name or f"duplicate_{col}", None, _zero, grouped_column=col)


def allowed_values(col: str, values, name: str) -> Rule:
    """Rows whose non-NULL value is outside ``values``."""
    return row_rule(name, lambda: F.col(col).isNotNull() & ~F.col(col).isin(*values))


def blocked_values(col: str, values, name: str) -> Rule:
    """Rows whose value is one of ``values``."""
    return row_rule(name, lambda: F.col(col).isin(*values))


def min_length(col: str, n: int, name: str) -> Rule:
    """Rows whose non-NULL value has fewer than ``n`` characters."""
    return row_rule(name, lambda: F.length(F.col(col)) < n)


def value_range(col: str, lo: float, hi: float, name: str) -> Rule:
    """Rows whose non-NULL value is outside ``[lo, hi]``."""
    return row_rule(name, lambda: ~F.col(col).between(lo, hi))


def pattern_share(col: str, regex: str, max_pct: float, name: str) -> Rule:
    """Percentage of all rows whose non-NULL value does not match ``regex``;
    passes below ``max_pct``. NULL (and failing) on an empty table."""
    def broken() -> Column:
        return F.col(col).isNotNull() & ~F.col(col).rlike(regex)

    def metric() -> Column:
        return F.try_divide(F.lit(100.0) * F.count_if(broken()), F.count(F.lit(1)))
    return Rule(name, metric, lambda v: v < max_pct, broken=broken)


def freshness(col: str, now: dt.datetime, max_hours: float, name: str = "freshness") -> Rule:
    """Hours from the newest ``col`` to ``now``; passes under ``max_hours``."""
    now_col = wall_clock(now)
    return Rule(name, lambda: hours_between(F.max(F.col(col)), now_col), lambda v: v < max_hours)


def run_checks(df: DataFrame, table: str, rules: list[Rule]) -> DataFrame:
    """Evaluate all rules; one row per rule in rule order."""
    plain = [r for r in rules if r.metric is not None]
    spark = df.sparkSession
    parts = []
    if plain:
        measured = df.agg(*[r.metric().cast("double").alias(f"_m{i}") for i, r in enumerate(plain)])
        parts.append(measured)
    for i, r in enumerate(rules):
        if r.grouped_column is not None:
            c = r.grouped_column
            repeated = (df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
                        .agg(F.count_if(F.col("_n") > 1).cast("double").alias(f"_g{i}")))
            parts.append(repeated)
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    wide = parts[0]
    for p in parts[1:]:
        wide = wide.crossJoin(p)
    entries = []
    plain_index = {id(r): i for i, r in enumerate(plain)}
    for i, r in enumerate(rules):
        value = F.col(f"_m{plain_index[id(r)]}") if r.metric is not None else F.col(f"_g{i}")
        outcome = F.when(F.coalesce(r.passes(value), F.lit(False)), "pass").otherwise("fail")
        entries.append(F.struct(F.lit(table).alias("table"), F.lit(r.name).alias("check"),
                                value.alias("value"), outcome.alias("outcome")))
    return wide.select(F.inline(F.array(*entries)))


def failed_checks(rules: list[Rule]) -> Column:
    """Names of the rules that a row breaks by itself, in alphabetical order,
    joined by commas; null if it breaks none. Rules on whole tables are left out."""
    by_name = {r.name: r.broken for r in rules if r.broken}
    names = F.array_compact(F.array(*(F.when(by_name[n](), F.lit(n)) for n in sorted(by_name))))
    return F.when(F.size(names) > 0, F.array_join(names, ","))


def enforce(results: DataFrame) -> list:
    """Report every result, then raise :class:`QualityGateError` on any failure.

    Collects only the result rows (one per rule).
    """
    rows = results.collect()
    for r in rows:
        log.info("%s %s value=%s %s", r["table"], r["check"], r["value"], r["outcome"])
    failed = [(r["check"], r["value"]) for r in rows if r["outcome"] != "pass"]
    if failed:
        raise QualityGateError(rows[0]["table"], failed)
    return rows


# -- the three layer suites ----------------------------------------------------------

ALLOWED_STATUSES = ("OPERATIONAL", "CLOSED_TEMPORARILY")
PHONE_PATTERN = r"^\+91[0-9]{10}\z"


def raw_suite(now: dt.datetime, max_age_hours: float = 24.0) -> list[Rule]:
    return [row_count(), freshness("ingested_at", now, max_age_hours), missing("ingested_at")]


def staging_suite() -> list[Rule]:
    return [
        missing("place_id"),
        duplicates("place_id"),
        missing("area"),
        blocked_values("area", STREET_DESCRIPTORS + ("India",), "blocked_area"),
        min_length("area", 3, "short_area"),
    ]


def leads_suite() -> list[Rule]:
    return [
        row_count(),
        missing("place_id"),
        duplicates("place_id"),
        missing("name"),
        missing("area"),
        missing("city"),
        allowed_values("business_status", ALLOWED_STATUSES, "invalid_status"),
        value_range("rating", 0, 5, "rating_range"),
        pattern_share("phone_clean", PHONE_PATTERN, 5.0, "phone_format_pct"),
    ]


def validate_raw(raw: DataFrame, now: dt.datetime) -> DataFrame:
    return run_checks(raw, "raw_places", raw_suite(now))


def validate_staging(staged: DataFrame) -> DataFrame:
    return run_checks(staged, "stg_places", staging_suite())


def validate_leads(leads: DataFrame) -> DataFrame:
    return run_checks(leads, "leads", leads_suite())


# -- source declarations of the raw layer ----------------------------------------------

def source_freshness(raw: DataFrame, now: dt.datetime, warn_hours: float = 24.0,
                     error_hours: float = 48.0) -> DataFrame:
    """Graded freshness: pass, warn from ``warn_hours``, error from ``error_hours``
    or when nothing was ever loaded."""
    now_col = wall_clock(now)
    g = raw.agg(F.max("ingested_at").alias("last_loaded"))
    age = hours_between(F.col("last_loaded"), now_col)
    status = (F.when(F.col("age_hours").isNull(), "error")
              .when(F.col("age_hours") < warn_hours, "pass")
              .when(F.col("age_hours") < error_hours, "warn").otherwise("error"))
    return g.withColumn("age_hours", age).withColumn("status", status)


def not_null_violations(raw: DataFrame, cols=("raw_data", "ingested_at")) -> DataFrame:
    """Input rows breaking a not-null rule, once per broken rule."""
    out = None
    for c in cols:
        part = raw.where(F.col(c).isNull()).select("raw_data", "ingested_at",
                                                   F.lit(c).alias("rule"))
        out = part if out is None else out.unionByName(part)
    return out
