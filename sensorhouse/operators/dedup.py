"""Keep the first copy of each event in arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the first by ``order`` (arrival, never event time).

    Planned as a hash shuffle on the key with a per-partition top-1 limit on
    both sides of it, so at most one row per key and map partition crosses
    the network.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_arrival_rank", F.row_number().over(w)).filter("_arrival_rank = 1").drop(
        "_arrival_rank"
    )

