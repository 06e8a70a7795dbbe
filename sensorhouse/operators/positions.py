"""Global positions and running totals without a single-task window.

A window with no partition key funnels every row through one task.  These
helpers range-partition on the sort key instead, count rows (or sum a value)
per partition, and turn the per-partition totals (one row per partition, so
a proven-small table) into offsets that are broadcast back.  The sorted frame
is checkpointed to the shared checkpoint folder first, so both passes see
the same partitions and ids even if an executor is lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorhouse.session import scratch_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _sorted_checkpoint(df: DataFrame, order: Sequence[str]) -> DataFrame:
    scratch_root(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    return tagged.checkpoint(eager=True)


def _offsets(per_partition: DataFrame, value: str) -> DataFrame:
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return per_partition.select(
        "_pid", F.coalesce(F.sum(value).over(before), F.lit(0)).alias("_offset")
    )


def global_positions(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Number all rows 1..n by ``order`` (which should be unique for stable numbers)."""
    tagged = _sorted_checkpoint(df, order)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _offsets(counts, "_n")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + local + 1)
        .drop("_pid", "_mid", "_offset")
    )


def running_total_before(
    df: DataFrame, order: Sequence[str], value: str, name: str = "total_before"
) -> DataFrame:
    """Add the sum of ``value`` over all rows strictly before each row in ``order``."""
    tagged = _sorted_checkpoint(df, order)
    sums = tagged.groupBy("_pid").agg(F.sum(value).alias("_s"))
    offsets = _offsets(sums, "_s")
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_pid", "_mid", "_offset")
    )
