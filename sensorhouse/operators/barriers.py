"""An optimizer fence for frames that are parsed once or used twice in one plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """Pass rows through a one-element ``inline`` that the optimizer cannot see through.

    Two effects, both wanted:

    - Filters on the fenced columns cannot be pushed below it.  Catalyst
      pushes a filter below a projection by substituting the projected
      expressions, so a filter on a parsed column would otherwise parse every
      line again.
    - Nothing below it is pruned differently for different consumers.  When
      one plan uses the same frame twice (a scalar such as the latest event
      time, plus a per-group aggregate), both uses then see an identical
      subtree, and adaptive execution runs its shuffles once and reuses them.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
