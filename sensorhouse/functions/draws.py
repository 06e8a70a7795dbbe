"""Reproducible pseudo-random draws keyed by row content.

``rand(seed)`` changes with partitioning, so a draw is derived from a digest
of the seed, a purpose and a row key instead: the first eight hex digits of
the MD5 of ``"seed|purpose|key"`` as an integer, over 2**32.  The same key
gets the same draw in any plan, on any cluster, and in SQL engines that
offer MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def uniform_draw(key: Column | str, purpose: str, seed: int = DEFAULT_SEED) -> Column:
    """A value in [0, 1) fixed by (seed, purpose, key)."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(purpose), key.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(4294967296.0)
