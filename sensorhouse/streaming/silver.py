"""Streaming Silver: from a typed event feed, or from landing files as they land.

Each Silver micro-batch appears as a folder of its own, once.  It is written
under a hidden name and renamed when complete, so readers see all of a batch or
nothing of it, and a replayed batch that finds its folder writes nothing.  This
needs a file system that renames folders in one step, as HDFS does.

The first copy of an event to arrive is kept.  Within a micro-batch the order
of arrival decides, so by default a micro-batch takes all files that are there.
A limit on files per micro-batch is safe only if the files' modification times
follow the arrival order of their rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from sensorhouse.operators import bronze
from sensorhouse.operators.validation import is_valid
from sensorhouse.plans.landing import EVENT_SCHEMA, QUARANTINE_COLUMNS, SILVER_COLUMNS
from sensorhouse.session import prepare_session
from sensorhouse.settings import DEFAULT_RULES, ValidationRules
from sensorhouse.sources.landing import pack_small_files, relative_path

TYPED_FEED_SCHEMA = StructType(
    [
        *EVENT_SCHEMA.fields,
        StructField("source_file", StringType()),
        StructField("source_line", LongType()),
        StructField("ingested_at", TimestampType()),
    ]
)
TYPED_ARRIVAL_ORDER: tuple[str, ...] = ("ingested_at", "source_file", "source_line")

# Process what is available, then stop; pass e.g. {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW = {"availableNow": True}
LANDING_ARRIVAL_ORDER: tuple[str, ...] = ("arrived_at", "_source_file", "_source_line")

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_first_arrival(valid: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Streaming keep-first state: per key, the first row by ``order`` ever seen.

    A streaming aggregation (update mode) keeps, per key, the row with the
    smallest arrival key (``min_by``, so order inside a micro-batch does not
    matter) and the first and last micro-batch times that touched the key.
    A key is new in a micro-batch exactly when both times are that batch's
    time (replays reuse the recorded batch time).  There is no watermark:
    a copy arriving days later still finds its key.
    """
    columns = list(valid.columns)
    stamped = valid.withColumn("_batch_time", F.current_timestamp())
    return stamped.groupBy(key).agg(
        F.min_by(F.struct(*columns), F.struct(*order)).alias("_first"),
        F.min("_batch_time").alias("_first_batch"),
        F.max("_batch_time").alias("_last_batch"),
    )


def _append_first_arrivals(silver_path: str, columns: Sequence[str]):
    """foreachBatch writer: new keys' first rows into ``silver_path/batch-<id>``, once per batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        context = batch.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path
        target = path(f"{silver_path}/batch-{batch_id:012d}")
        files = target.getFileSystem(context._jsc.hadoopConfiguration())
        if files.exists(target):
            return
        # Readers skip names that begin with an underscore.
        staged = f"{silver_path}/_staged/{uuid.uuid4().hex}"
        new = batch.filter(F.col("_first_batch") == F.col("_last_batch")).select("_first.*")
        new.select(*columns).write.parquet(staged)
        if not files.rename(path(staged), target):
            raise OSError(f"could not publish micro-batch {batch_id} as {target}")

    return write


def _first_arrival_sink(
    rows: DataFrame, silver_path: str, checkpoint: str, columns: Sequence[str], trigger: dict
) -> StreamingQuery:
    # The state has a row for every event ever seen, so it is kept on disk.  A stream takes the
    # session's settings when it starts, and goes on with the kind of state its checkpoint has.
    conf = rows.sparkSession.conf
    before = conf.get(_STATE_PROVIDER)
    conf.set(_STATE_PROVIDER, _DISK_STATE)
    try:
        return (
            rows.writeStream.outputMode("update")
            .foreachBatch(_append_first_arrivals(silver_path, columns))
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )
    finally:
        conf.set(_STATE_PROVIDER, before)


def _file_limit(files_per_batch: int | None) -> dict[str, int]:
    return {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}


def typed_feed_stream(spark: SparkSession, feed_path: str, files_per_batch: int | None = None) -> DataFrame:
    """The typed event feed as a stream of Parquet files, oldest first."""
    prepare_session(spark)
    pack_small_files(spark)
    return (
        spark.readStream.schema(TYPED_FEED_SCHEMA)
        .option("recursiveFileLookup", "true")
        .options(**_file_limit(files_per_batch))
        .parquet(feed_path)
    )


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def start_typed_silver(
    events: DataFrame,
    silver_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    rules: ValidationRules = DEFAULT_RULES,
    trigger: dict = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Start the Silver and quarantine queries over a typed event stream.

    Silver holds, per event_id, the first valid row by (ingested_at,
    source_file, source_line); invalid rows are appended to the quarantine.
    Both run until the available input is processed and resume from their
    checkpoints.
    """
    flagged = events.withColumn("_valid", is_valid(rules))
    valid = flagged.filter("_valid").drop("_valid")
    invalid = flagged.filter(~F.col("_valid")).drop("_valid")
    silver = keep_first_arrival(valid, "event_id", TYPED_ARRIVAL_ORDER)
    return [
        _first_arrival_sink(silver, silver_path, f"{checkpoint_root}/silver", valid.columns, trigger),
        _file_sink(invalid, quarantine_path, f"{checkpoint_root}/quarantine", trigger),
    ]


def read_typed_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """The committed rows of a streaming typed Silver (all micro-batch folders)."""
    return spark.read.schema(TYPED_FEED_SCHEMA).option("recursiveFileLookup", "true").parquet(silver_path)


def silver_stream(spark: SparkSession, silver_path: str, schema: StructType = TYPED_FEED_SCHEMA) -> DataFrame:
    """New Silver rows as a stream, for tables kept downstream of Silver."""
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(silver_path)


def landing_line_stream(spark: SparkSession, landing_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Landing files as they arrive, oldest first, split into numbered physical lines.

    A landing file lands whole, so each new file is read as one text value
    and split on line breaks (\\n, \\r\\n or \\r); the position gives the
    physical line number, blank lines included.  The file's modification
    time is its arrival time.
    """
    prepare_session(spark)
    pack_small_files(spark)
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .options(**_file_limit(files_per_batch))
        .load(landing_root)
        .select(
            relative_path(F.col("_metadata.file_path"), landing_root).alias("source_file"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.split("value", r"\r\n?|\n").alias("_parts"),
        )
    )
    # What follows a file's last line break is a line only if it is not empty.
    last_is_empty = F.element_at("_parts", -1) == ""
    whole_lines = F.when(last_is_empty, F.slice("_parts", 1, F.size("_parts") - 1)).otherwise(F.col("_parts"))
    lines = files.select("source_file", "arrived_at", F.posexplode(whole_lines).alias("_pos", "line"))
    return lines.select("source_file", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "arrived_at", "line")


def start_landing_silver(
    lines: DataFrame,
    silver_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    rules: ValidationRules = DEFAULT_RULES,
    trigger: dict = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Start Silver and quarantine queries over a stream of landing lines.

    Per event_id Silver keeps the first valid line by (arrived_at, file,
    line); a copy that arrives later never replaces it, whatever its path.
    Every rejected line is appended to the quarantine with its text.
    """
    typed = bronze.coerce(bronze.parse_lines(lines))
    ok = ~F.col("_parse_error") & is_valid(rules)
    flagged = typed.withColumn("_valid", ok)
    valid = flagged.filter("_valid").select(*SILVER_COLUMNS, "arrived_at")
    rejected = flagged.filter(~F.col("_valid")).withColumn("_raw_record", F.col("_line_text")).select(
        *QUARANTINE_COLUMNS
    )
    silver = keep_first_arrival(valid, "event_id", LANDING_ARRIVAL_ORDER)
    return [
        _first_arrival_sink(silver, silver_path, f"{checkpoint_root}/silver", SILVER_COLUMNS, trigger),
        _file_sink(rejected, quarantine_path, f"{checkpoint_root}/quarantine", trigger),
    ]


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an available-now trigger to finish; raise their failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

