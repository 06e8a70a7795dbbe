"""Bronze: landing lines parsed as JSON objects, then typed.

A line that is empty or only white space is skipped.  Any other line,
stripped, must be exactly one JSON object (NaN and infinities allowed as
numbers); anything else (truncated objects, single quotes, trailing junk, two
objects on one line, bare values) is a parse error.  Spark's JSON reader
ignores trailing text and keeps only the first of two objects, so the line is
parsed as the first element of a two-element array ``[line,{}]``; any other
shape fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from sensorhouse.functions.coercion import (
    finite_or_null,
    json_value_text,
    reading_from_variant,
    timestamp_from_text,
    variant_kind,
    variant_text,
    whole_number,
)
from sensorhouse.operators.barriers import fence
from sensorhouse.operators.dedup import keep_first
from sensorhouse.operators.validation import is_valid
from sensorhouse.settings import DEFAULT_RULES, EVENT_FIELDS, LANDING_ARRIVAL, READINGS, TEXT_FIELDS

# White space as Python's str.strip() understands it.
WHITE_SPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

_EVENT_VARIANTS = StructType([StructField(c, VariantType()) for c in EVENT_FIELDS])
_JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}

_WRITTEN_ROW = (
    "_source_file string, _source_line bigint, _parse_error boolean, _raw_record string, _event struct<"
    + ", ".join(f"`{c}`: string" for c in EVENT_FIELDS) + ">"
)


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a batch input over all cores when it arrives in fewer partitions.

    Parsing is the costliest per-line step and runs before any shuffle, so
    an input read as one split (one small file, one row group) would be
    parsed by one task.  Large inputs already have many splits and pass
    through unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    # The scan spreads as many files as there are cores by itself.  Asking for the partitions of
    # numbered landing lines would first run the job that counts the lines of every file.
    if len(df.inputFiles()) >= cores:
        return df
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def _has_foreign_number(text: Column) -> Column:
    """True for the tokens INF and +Infinity outside strings, which Spark's parser reads as numbers."""
    outside = F.regexp_replace(text, r'"(?:\\.|[^"\\])*+"', '""')
    suspect = text.contains("INF") | text.contains("+Infinity")
    return F.when(suspect, outside.rlike(r"INF|[+]Infinity")).otherwise(F.lit(False))


def is_blank(line: Column) -> Column:
    return line.rlike(f"^{WHITE_SPACE}*$")


def stripped(line: Column) -> Column:
    # Most lines run from brace to brace; the pattern, which tries every character, is for the others.
    bare = line.startswith("{") & line.endswith("}")
    return F.when(bare, F.make_valid_utf8(line)).otherwise(F.regexp_replace(line, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", ""))


def parse_lines(lines: DataFrame, file_col: str = "source_file", line_col: str = "line_no") -> DataFrame:
    """Non-blank lines with ``_source_file``, ``_source_line``, ``_parse_error``,
    ``_raw_record`` (the stripped line of a parse error), ``_line_text`` (the
    stripped line) and ``_event`` (a struct of the 14 event keys as JSON
    variants; null on parse errors).

    Extra keys are never materialised, however large.  Extra input columns
    (such as ``arrived_at``) are kept.
    """
    text = stripped(F.col("line"))
    as_array = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), ArrayType(_EVENT_VARIANTS), _JSON_OPTIONS)
    extra = [c for c in lines.columns if c not in (file_col, line_col, "line")]
    nonblank = spread_small_input(lines).filter(~is_blank(F.col("line")))
    parsed = fence(
        nonblank.select(
            F.col(file_col).alias("_source_file"),
            F.col(line_col).alias("_source_line"),
            *extra,
            text.alias("_text"),
            as_array.alias("_arr"),
        )
    )
    ok = F.coalesce((F.size("_arr") == 2) & F.col("_arr")[0].isNotNull(), F.lit(False)) & ~_has_foreign_number(F.col("_text"))
    return parsed.select(
        "_source_file",
        "_source_line",
        *extra,
        (~ok).alias("_parse_error"),
        F.when(~ok, F.col("_text")).alias("_raw_record"),
        F.col("_text").alias("_line_text"),
        F.when(ok, F.col("_arr")[0]).alias("_event"),
    )


def rows_as_json(parsed: DataFrame) -> DataFrame:
    """Parsed lines as JSON lines (column ``value``) for :func:`event_text`.

    Each holds the line's place and flags, and under ``_event`` the event's own
    text, untouched.
    """
    place = F.to_json(F.struct("_source_file", "_source_line", "_parse_error", "_raw_record"), {"ignoreNullFields": "false"})
    event = F.when(F.col("_parse_error"), "null").otherwise(F.col("_line_text"))
    opened = F.expr("left(place, length(place) - 1)")
    return parsed.select(place.alias("place"), event.alias("event")).select(
        F.concat(opened, F.lit(',"_event":'), F.col("event"), F.lit("}")).alias("value")
    )


def event_text(parsed: DataFrame, folder: str) -> DataFrame:
    """Each of the 14 event keys as text: a string's content, or any other value as written in the line.

    Spark keeps a value's own text (72.50, 1e999, the key order and spaces of an
    object) only where its JSON file reader fills a string column, not in
    ``from_json``.  So the parsed lines are written to ``folder``, a new one, and
    read back by that reader; each row carries its file and line along.
    """
    rows_as_json(parsed).write.option("lineSep", "\n").text(folder)
    reader = parsed.sparkSession.read.schema(_WRITTEN_ROW).options(mode="FAILFAST", allowSingleQuotes="false", lineSep="\n")
    return reader.json(folder).select("_source_file", "_source_line", "_parse_error", "_raw_record", *[f"_event.{c}" for c in EVENT_FIELDS])


def field_values() -> list[Column]:
    """The 14 event fields from ``_event`` and the kinds of its values, in order: texts, numbers and the timestamp's text."""
    out = []
    for c in EVENT_FIELDS:
        value, kind = F.col(f"_event.{c}"), F.col(f"_kind_{c}")
        if c in TEXT_FIELDS:
            out.append(json_value_text(value, kind, F.col("_line_text"), c).alias(c))
        elif c == "timestamp":
            out.append(F.when(kind == "STRING", variant_text(value)).alias(c))
        elif c == "floor" or c in READINGS:
            out.append(reading_from_variant(value, kind).alias(c))
    return out


def coerce(parsed: DataFrame) -> DataFrame:
    """Typed rows: location and metadata columns, then the 14 coerced event fields.

    Each step names what the next one uses several times.  In one large
    expression, Spark would work out the same value anew for every use.
    """
    keep = [c for c in parsed.columns if c != "_event"]
    known = parsed.select("*", *[variant_kind(F.col(f"_event.{c}")).alias(f"_kind_{c}") for c in EVENT_FIELDS])
    values = known.select(*keep, *field_values())
    finite = values.withColumns({c: finite_or_null(F.col(c)) for c in ("floor", *READINGS)})
    return fence(
        finite.withColumns({"floor": whole_number(F.col("floor")), "timestamp": timestamp_from_text(F.col("timestamp"))})
    )


def typed_lines(
    lines: DataFrame, rules=None, file_col: str = "source_file", line_col: str = "line_no"
) -> DataFrame:
    """Non-blank landing lines parsed and coerced, with ``_ok``: parsed and valid.

    Among ``_ok`` lines, the first per event_id by (file, line) in any file
    is kept; later valid copies are duplicates whatever their payload.
    """
    rules = rules or DEFAULT_RULES
    typed = coerce(parse_lines(lines, file_col, line_col))
    return typed.withColumn("_ok", ~F.col("_parse_error") & is_valid(rules))


def kept_lines(typed: DataFrame) -> DataFrame:
    """The first valid line of each event_id, by a top-1 limit per event (no hot-key gathering)."""
    return keep_first(typed.filter("_ok"), "event_id", LANDING_ARRIVAL)
