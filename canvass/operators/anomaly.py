"""Load-volume anomaly scores against the history of earlier loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


MIN_SPREAD = 0.02


def load_volumes(raw: DataFrame) -> DataFrame:
    """Rows per load (distinct non-NULL ``ingested_at``)."""
    return (raw.where(F.col("ingested_at").isNotNull())
            .groupBy("ingested_at").agg(F.count(F.lit(1)).alias("rows")))


def _median(sorted_values: Column) -> Column:
    n = F.size(sorted_values)
    lo = F.element_at(sorted_values, F.floor((n + 1) / 2).cast("int"))
    hi = F.element_at(sorted_values, F.floor(n / 2).cast("int") + 1)
    return F.when(n > 0, (lo.cast("double") + hi.cast("double")) / 2)


def score_loads(volumes: DataFrame, history: int = 28, min_history: int = 5,
                threshold: float = 3.5) -> DataFrame:
    """Score each load's row count against the previous ``history`` loads.

    The baseline is the median of earlier loads and the spread their median
    absolute deviation (MAD), so one earlier spike does not hide the next
    anomaly. After loads of nearly constant size the spread counts as at least
    ``MIN_SPREAD`` of the median, and one row. ``score`` is the modified
    z-score ``0.6745 (rows - median) / spread``; a load is a ``spike`` or ``drop`` when ``|score| >= threshold``
    and at least ``min_history`` earlier loads exist. The window runs over
    the per-load table (one row per load) and holds at most ``history``
    values per row.
    """
    w = Window.orderBy("ingested_at").rowsBetween(-history, -1)
    hist = volumes.select("ingested_at", "rows",
                          F.array_sort(F.collect_list("rows").over(w)).alias("_h"))
    with_median = hist.withColumn("baseline_median", _median(F.col("_h")))
    deviations = F.array_sort(F.transform(F.col("_h"), lambda x: F.abs(x - F.col("baseline_median"))))
    scored = with_median.select(
        "ingested_at", "rows", F.size("_h").alias("history_loads"), "baseline_median",
        _median(deviations).alias("baseline_mad"))
    spread = F.greatest("baseline_mad", F.col("baseline_median") * MIN_SPREAD, F.lit(1.0))
    score = F.when(F.col("baseline_median").isNotNull(),
                   F.lit(0.6745) * (F.col("rows") - F.col("baseline_median")) / spread)
    unusual = (F.col("history_loads") >= min_history) & (F.abs(F.col("score")) >= threshold)
    return scored.withColumn("score", score).withColumn(
        "flag", F.when(unusual & (F.col("score") > 0), "spike")
        .when(unusual & (F.col("score") < 0), "drop").otherwise("normal"))
