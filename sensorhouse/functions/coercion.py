"""Typing of landing values parsed as JSON variants.

A reading is a JSON number, or a JSON string holding a plain decimal (sign,
digits, optional fraction and exponent, white space around it).  Booleans,
other text ('abc', '1d', '0x1p3'), arrays, objects, NaN and infinities give
null.  A timestamp is an ISO-8601 string in one of a few strict layouts;
without a zone it is UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorhouse.functions.numeric import is_finite

# Text that counts as a plain decimal number.
PLAIN_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Accepted timestamp layout: date, 'T' or one space, time, up to 6 fraction digits, optional zone.
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"

# Variant type names of JSON numbers.
_NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def variant_kind(v: Column) -> Column:
    """The JSON type of a parsed value: 'STRING', 'BOOLEAN', 'BIGINT', 'DECIMAL(3,1)', 'OBJECT<..>'..."""
    return F.schema_of_variant(v)


def variant_text(v: Column) -> Column:
    """A JSON string's content, or another value's JSON text; null for JSON null."""
    return F.variant_get(v, "$", "string")


def variant_string(v: Column) -> Column:
    """The content of a JSON string; null for every other type."""
    return F.when(variant_kind(v) == "STRING", variant_text(v))


def _number_token(key: str) -> str:
    # The number token written after a top-level "key": in an object's text.
    return (
        '"' + key + r'"\s*:\s*(-?(?:[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity))\s*[,}]'
    )


def json_value_text(v: Column, kind: Column, line: Column, key: str) -> Column:
    """A value of key ``key`` as text: a JSON string's content, a number as written
    in the line (72.50 stays 72.50), and JSON text for booleans, arrays and objects.

    ``kind`` is the value's :func:`variant_kind`.  The line may give the same key in a nested object too, so the text found in
    it counts only if it is the same number.
    """
    found = F.regexp_extract(line, _number_token(key), 1)
    written = F.when(found.try_cast("double") == F.variant_get(v, "$", "double"), found)
    return (
        F.when(kind == "STRING", variant_text(v))
        .when(kind.rlike(_NUMBER_KIND), F.coalesce(written, variant_text(v)))
        .otherwise(variant_text(v))
    )


def reading_from_variant(v: Column, kind: Column) -> Column:
    """A double from a JSON number or a plain-decimal string, else null; ``kind`` is the value's :func:`variant_kind`.

    Numbers too large for a double are infinite: see :func:`finite_or_null`.
    """
    text = variant_text(v)
    return (
        F.when(kind.rlike(_NUMBER_KIND), F.variant_get(v, "$", "double"))
        .when((kind == "STRING") & text.rlike(PLAIN_DECIMAL), F.trim(text).try_cast("double"))
    )


def finite_or_null(x: Column) -> Column:
    """An ordinary number as it is; null for NaN and infinities."""
    return F.when(is_finite(x), x)


def whole_number(x: Column) -> Column:
    """A long from a finite whole double (1.0 gives 1), else null."""
    return F.when(x == F.floor(x), x.try_cast("bigint"))


def timestamp_from_text(text: Column) -> Column:
    """A UTC timestamp from strict ISO-8601 text; impossible dates and other text give null."""
    return F.when(text.rlike(ISO_TIMESTAMP), text.try_cast("timestamp"))
