"""Join helpers that broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSION_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the table has at most ``max_rows`` rows.

    Meant for stored dimension tables: the check reads at most
    ``max_rows + 1`` rows of the table.  A larger table is left to the
    planner (a shuffle join, which adaptive execution may still turn into a
    broadcast from measured sizes).  Tables derived from large inputs should
    not be checked this way, since the check would compute them an extra time.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df
