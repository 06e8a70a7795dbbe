"""Jobs from raw landing lines: parsing views, the Silver layer, its quarantine and counts.

The lines come either from landing files (:func:`sensorhouse.sources.landing.read_landing_files`)
or from a table of lines with the same columns (source_file, line_no, arrived_at, line).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sensorhouse.functions.coercion import variant_string
from sensorhouse.functions.timefn import utc_date
from sensorhouse.operators import bronze
from sensorhouse.operators.validation import rule_checks, rule_violations_of_checks
from sensorhouse.session import new_run_folder, scratch_root
from sensorhouse.settings import DEFAULT_RULES, EVENT_FIELDS, LANDING_ARRIVAL, READINGS, ValidationRules
from sensorhouse.sources.tables import sensor_lines

log = logging.getLogger(__name__)

_TYPES = {"floor": LongType(), "timestamp": TimestampType(), **{r: DoubleType() for r in READINGS}}
EVENT_SCHEMA = StructType([StructField(c, _TYPES.get(c, StringType())) for c in EVENT_FIELDS])
SILVER_SCHEMA = StructType(
    [*EVENT_SCHEMA.fields, StructField("_source_file", StringType()), StructField("_source_line", LongType())]
)
QUARANTINE_SCHEMA = StructType(
    [
        StructField("_source_file", StringType()),
        StructField("_source_line", LongType()),
        StructField("_parse_error", BooleanType()),
        StructField("_raw_record", StringType()),
        *EVENT_SCHEMA.fields,
    ]
)
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)
QUARANTINE_COLUMNS = tuple(f.name for f in QUARANTINE_SCHEMA.fields)

# JSON-lines options: nulls written explicitly, timestamps ISO-8601 with offset and microseconds.
JSON_LINES_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


@dataclass(frozen=True)
class LandingRun:
    """Where a Silver run over landing lines wrote, and what it counted."""

    silver_path: str
    quarantine_path: str
    loaded: int
    rejected: int
    duplicates_removed: int
    written: int


def run_silver_layer(
    lines: DataFrame, out_folder: str, rules: ValidationRules = DEFAULT_RULES
) -> LandingRun:
    """Landing lines to Silver (Parquet) and quarantine (JSON lines) under ``out_folder``.

    Silver holds the first valid line per event_id by (file, line), ordered by
    time then arrival and partitioned by UTC event date.  The quarantine holds
    every rejected line with its stripped text and coerced fields.  Both
    replace earlier output.  Counts are observed while writing.
    """
    silver_path, quarantine_path = f"{out_folder}/silver", f"{out_folder}/quarantine"
    # Both outputs and the counts read one parse of the landing lines.
    typed = bronze.typed_lines(lines, rules).persist(StorageLevel.MEMORY_AND_DISK)

    # The quarantine's write passes every line, so it counts the valid ones too.  A count observed
    # while Silver is written would see rows twice, since its sort samples its input.
    lines_obs = Observation("lines")
    rejected = (
        typed.observe(lines_obs, F.count(F.lit(1)).alias("loaded"), F.count_if(~F.col("_ok")).alias("rejected"))
        .filter(~F.col("_ok"))
        .withColumn("_raw_record", F.col("_line_text"))
        .select(*QUARANTINE_COLUMNS)
    )
    rejected.write.mode("overwrite").options(**JSON_LINES_OPTIONS).json(quarantine_path)

    written_obs = Observation("written")
    kept = bronze.kept_lines(typed).select(*SILVER_COLUMNS)
    ordered = kept.orderBy("timestamp", *LANDING_ARRIVAL).observe(written_obs, F.count(F.lit(1)).alias("n"))
    ordered.withColumn("event_date", utc_date("timestamp")).write.mode("overwrite").partitionBy(
        "event_date"
    ).parquet(silver_path)

    loaded_n, rejected_n, written_n = lines_obs.get["loaded"], lines_obs.get["rejected"], written_obs.get["n"]
    typed.unpersist()
    run = LandingRun(
        silver_path,
        quarantine_path,
        loaded=loaded_n,
        rejected=rejected_n,
        duplicates_removed=loaded_n - rejected_n - written_n,
        written=written_n,
    )
    log.info(
        "Silver run: loaded %d, rejected %d, duplicates removed %d, written %d",
        run.loaded,
        run.rejected,
        run.duplicates_removed,
        run.written,
    )
    return run


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver written by :func:`run_silver_layer`, with its full schema even when empty."""
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*SILVER_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The JSON-lines quarantine written by :func:`run_silver_layer`."""
    return spark.read.schema(QUARANTINE_SCHEMA).options(**JSON_LINES_OPTIONS).json(path)


def bronze_scan_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with parse flags, raw text of parse errors, and the 14 keys as text."""
    return bronze.event_text(bronze.parse_lines(lines), new_run_folder(lines.sparkSession, "event-text"))


def silver_run_counts_of(lines: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> DataFrame:
    """One row: lines loaded, rejected, removed as duplicates and written by a Silver run.

    Every event with a valid line has exactly one kept line, so the written
    count is the number of distinct valid event ids; the whole report is one
    aggregation over one parse.
    """
    ok = F.col("_ok")
    totals = bronze.typed_lines(lines, rules).agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(~ok).alias("rejected"),
        F.count_if(ok).alias("_valid"),
        F.count_distinct(F.when(ok, F.col("event_id"))).alias("written"),
    )
    return totals.select(
        "loaded", "rejected", (F.col("_valid") - F.col("written")).alias("duplicates_removed"), "written"
    )


def quality_by_file_of(lines: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> DataFrame:
    """Per landing file: lines, blank lines, parse errors, invalid, duplicates removed, kept.

    A narrow projection of the parse (file, line, flags, event id) is
    checkpointed so the lines are parsed once; the kept line of each event
    (the smallest (file, line) among its valid lines) is an aggregation per
    event, and every count is an aggregation per file.
    """
    typed = bronze.typed_lines(lines, rules).select(
        "_source_file", "_source_line", "_parse_error", "_ok", "event_id"
    )
    scratch_root(lines.sparkSession)
    typed = typed.checkpoint(eager=True)
    blanks = (
        lines.filter(bronze.is_blank(F.col("line")))
        .groupBy(F.col("source_file").alias("_source_file"))
        .agg(F.count(F.lit(1)).alias("blank_lines"))
    )
    per_file = typed.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("_parsed"),
        F.count_if("_parse_error").alias("parse_errors"),
        F.count_if(~F.col("_parse_error") & ~F.col("_ok")).alias("invalid"),
        F.count_if("_ok").alias("_valid"),
    )
    kept = (
        typed.filter("_ok")
        .groupBy("event_id")
        .agg(F.min(F.struct("_source_file", "_source_line")).alias("_first"))
        .groupBy(F.col("_first._source_file").alias("_source_file"))
        .agg(F.count(F.lit(1)).alias("kept"))
    )
    zero = F.lit(0).cast("bigint")
    joined = per_file.join(blanks, "_source_file", "full").join(kept, "_source_file", "left")
    b, p, v, k = (F.coalesce(c, zero) for c in ("blank_lines", "_parsed", "_valid", "kept"))
    return joined.select(
        F.col("_source_file").alias("source_file"),
        (b + p).alias("lines"),
        b.alias("blank_lines"),
        F.coalesce("parse_errors", zero).alias("parse_errors"),
        F.coalesce("invalid", zero).alias("invalid"),
        (v - k).alias("duplicates_removed"),
        k.alias("kept"),
    )


def quarantine_reasons_of(lines: DataFrame, rules: ValidationRules = DEFAULT_RULES) -> DataFrame:
    """One row per rejected landing line and broken rule: parse_error alone for a line that is
    not one JSON object, otherwise each validation rule its coerced fields break."""
    typed = bronze.typed_lines(lines, rules)
    parse_error = F.col("_parse_error")
    checks = {"parse_error": parse_error}
    checks.update({name: ~parse_error & broken for name, broken in rule_checks(rules).items()})
    return rule_violations_of_checks(typed, ("_source_file", "_source_line"), checks).select(
        F.col("_source_file").alias("source_file"), F.col("_source_line").alias("line_no"), "rule", "event_id"
    )


def quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Why each rejected landing line was rejected, one row per broken rule."""
    return quarantine_reasons_of(sensor_lines(spark, folder))


def malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landing lines that are not exactly one JSON object, with text and arrival time."""
    parsed = bronze.parse_lines(sensor_lines(spark, folder))
    return parsed.filter("_parse_error").select(
        F.col("_source_file").alias("source_file"),
        F.col("_source_line").alias("line_no"),
        "arrived_at",
        F.col("_raw_record").alias("raw_record"),
    )


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Each parsed landing record's floor and five readings as numbers, null when not plain finite decimals."""
    typed = bronze.coerce(bronze.parse_lines(sensor_lines(spark, folder)).filter(~F.col("_parse_error")))
    return typed.select(*LANDING_ARRIVAL, "floor", *READINGS)


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Each parsed landing record's timestamp text and its UTC instant, null when not strict ISO-8601."""
    parsed = bronze.parse_lines(sensor_lines(spark, folder)).filter(~F.col("_parse_error"))
    typed = bronze.coerce(parsed.withColumn("timestamp_text", variant_string(F.col("_event.timestamp"))))
    return typed.select(*LANDING_ARRIVAL, "timestamp_text", "timestamp")


def coerce_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsed landing record with its 14 typed event fields."""
    typed = bronze.coerce(bronze.parse_lines(sensor_lines(spark, folder)).filter(~F.col("_parse_error")))
    return typed.select(*LANDING_ARRIVAL, *EVENT_FIELDS)


def silver_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """What one Silver run over the landing lines loads, rejects, removes as duplicates and writes."""
    return silver_run_counts_of(sensor_lines(spark, folder))


def quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Data quality per landing file."""
    return quality_by_file_of(sensor_lines(spark, folder))


def quarantine_records(spark: SparkSession, folder: str) -> DataFrame:
    """Run Silver over the landing lines and read back the JSON-lines quarantine it wrote."""
    run = run_silver_layer(sensor_lines(spark, folder), new_run_folder(spark, "silver_layer"))
    return read_quarantine(spark, run.quarantine_path)
