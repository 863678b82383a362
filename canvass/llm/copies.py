"""Join rows with the one row that stands for all their copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than this part of all rows is joined by broadcast. There
#: are fewer than a thousand such groups, whatever the size of the data.
LARGE_SHARE = 1 / 1000


def join_copies(rows: DataFrame, groups: DataFrame, key: str, copies: str, total: int) -> DataFrame:
    """``rows`` with the columns of the row of ``groups`` that has the same ``key``.

    ``groups`` has a row for each key, with the number of its ``rows`` in the
    column ``copies``; ``total`` is the number of all rows. Rows of a large
    group stay where they are, so no task gets more than a small share of all
    rows. Both sides are read twice: ``groups`` should be stored, and hold
    narrow columns.
    """
    large = F.col(copies) > total * LARGE_SHARE
    few = F.broadcast(groups.where(large))
    rest = rows.join(F.broadcast(groups.where(large).select(key)), key, "left_anti")
    return rows.join(few, key).unionByName(rest.join(groups.where(~large), key))
