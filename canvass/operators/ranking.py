"""Global ranks without funnelling all rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition. Instead the rows are range-partitioned and sorted on the order
keys, each row gets its position inside its partition, and a tiny table of
per-partition row counts (one row per partition) turns that into a global
1-based rank. The sorted rows are checkpointed once, so the counts and the
ranks read the same partitions and the input is computed only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.session import durable

_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in 33 bits


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column following ``order`` (ties broken arbitrarily).

    The order keys should make the order total when a unique rank is needed.
    Without ``partitions`` there are as many as any shuffle has in the session
    (``spark.sql.shuffle.partitions``), and small ones are joined at run time.
    """
    ranges = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    sorted_df = ranges.sortWithinPartitions(*order)
    with_pos = sorted_df.withColumn("_mid", F.monotonically_increasing_id())
    with_pos = durable(with_pos.withColumn("_part", F.shiftright(F.col("_mid"), 33))
                       .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))))
    counts = with_pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    ranked = with_pos.join(F.broadcast(offsets), "_part", "left")
    return ranked.select(
        *df.columns,
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + F.lit(1)).cast("bigint").alias(name),
    )
