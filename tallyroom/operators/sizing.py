"""Broadcasting small lookup tables only when their size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """df with a broadcast hint when it has at most max_rows rows, else df as is.

    The count is one small job over the lookup table; beyond the bound the
    join is left to the planner (sort-merge or adaptive broadcast).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
