"""Reproducible rounding and order-independent sums.

Float sums depend on the order rows are added, and a shuffle changes that
order.  Sums and means are therefore taken exactly over readings quantized to
six decimals, and only the final value is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_SIX_DECIMALS = DecimalType(18, 6)
_WIDE = DecimalType(28, 6)
_WIDE_BOUND = 1e21
_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: Column | str) -> Column:
    """Two decimals, ties to even on the scaled value: rint(x * 100) / 100."""
    return F.rint(_col(c) * 100.0) / 100.0


def is_finite(c: Column | str) -> Column:
    """True for ordinary numbers; false for NaN and infinities, null for null."""
    return F.abs(_col(c)) < F.lit(_INF)


def ordinary_part(c: Column | str) -> Column:
    """The value to six decimals if it is below 1e12 in size, else null."""
    return _col(c).try_cast(_SIX_DECIMALS)


def large_part(c: Column | str) -> Column:
    """The value to six decimals if it is from 1e12 to 1e21 in size, else null."""
    c = _col(c)
    return F.when(ordinary_part(c).isNull() & (F.abs(c) <= F.lit(_WIDE_BOUND)), c.try_cast(_WIDE))


def huge_part(c: Column | str) -> Column:
    """The value itself if it is beyond 1e21 in size, else null; NaN gives null."""
    c = _col(c)
    return F.when((F.abs(c) > F.lit(_WIDE_BOUND)) & ~F.isnan(c), c)


def joined_sum(ordinary: Column, large: Column, huge: Column) -> Column:
    """One double from the sums of the three parts; null if all three are null."""
    exact = F.coalesce(ordinary + large, ordinary, large).cast("double")
    return F.coalesce(exact + huge, exact, huge)


def exact_sum(c: Column | str) -> Column:
    """Aggregate: sum of the values taken to six decimals, as a double.

    Ordinary and large values are summed apart, both exactly, so the row order
    never matters.  Values beyond 1e21, which no decimal column can hold, are
    added as doubles: right to about 15 digits.  Null when the group has no value.
    """
    return joined_sum(F.sum(ordinary_part(c)), F.sum(large_part(c)), F.sum(huge_part(c)))


def exact_mean(c: Column | str) -> Column:
    """Aggregate: exact sum over the count of non-null values."""
    c = _col(c)
    return exact_sum(c) / F.count(c)


def total(c: Column | str) -> Column:
    """Aggregate: exact sum, 0 for a group with no values."""
    return F.coalesce(exact_sum(c), F.lit(0.0))
