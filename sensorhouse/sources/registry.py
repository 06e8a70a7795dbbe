"""The building registry and the room templates, stored as whole JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, LongType, MapType, StringType, StructField, StructType

from sensorhouse.session import prepare_session

ROOM = StructType(
    [StructField("room_id", StringType()), StructField("name", StringType()), StructField("room_type", StringType())]
)
FLOOR = StructType([StructField("floor_number", LongType()), StructField("rooms", ArrayType(ROOM))])
BUILDING = StructType(
    [
        StructField("building_id", StringType()),
        StructField("list_position", LongType()),
        StructField("name", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("timezone", StringType()),
        StructField("floors", ArrayType(FLOOR)),
    ]
)
RANGES = StructType(
    [
        StructField("temperature_range", ArrayType(DoubleType())),
        StructField("humidity_range", ArrayType(DoubleType())),
        StructField("energy_range", ArrayType(DoubleType())),
        StructField("air_quality_range", ArrayType(LongType())),
        StructField("occupancy_range", ArrayType(LongType())),
    ]
)


def _documents(spark: SparkSession, root: str) -> DataFrame:
    """The text of every document under ``root``.

    Spark's readers leave out empty files, so the documents read are compared
    with the files listed: a file without content fails the job.
    """
    prepare_session(spark)
    documents = spark.read.text(root, wholetext=True, recursiveFileLookup=True)
    listed, found = len(documents.inputFiles()), documents.count()
    if found != listed:
        raise ValueError(f"{listed - found} of {listed} documents under {root} are empty")
    return documents


def _one_document(spark: SparkSession, path: str) -> DataFrame:
    """The text of the only document under ``path``."""
    documents = _documents(spark, path)
    found = documents.count()
    if found != 1:
        raise ValueError(f"expected one JSON document with content at {path}, found {found}")
    return documents


def _parsed(schema: DataType) -> Column:
    """The document's JSON value; a text that is not exactly one value of that form fails the job.

    Spark's parser ignores what follows a value, so the text is read as the
    first of two array elements.
    """
    options = {"mode": "FAILFAST", "allowSingleQuotes": "false"}
    pair = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit(",null]")), ArrayType(schema), options)
    failure = F.raise_error(F.lit("a document is not exactly one JSON value of the expected form"))
    return F.when((F.size(pair) == 2) & pair[0].isNotNull(), pair[0]).otherwise(failure)


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    """One row per building from every JSON document under ``root``.

    Each file holds a JSON array of building objects.  A file with content that
    is not valid JSON of that shape, or a missing folder, fails the job.  Arrays
    keep document order; nulls and empty arrays are kept as they are.
    """
    return _documents(spark, root).select(F.explode(_parsed(ArrayType(BUILDING))).alias("b")).select("b.*")


def read_registry_document(spark: SparkSession, path: str) -> DataFrame:
    """The buildings of a single registry document, with list_position numbered in document order."""
    listed = _one_document(spark, path).select(F.posexplode(_parsed(ArrayType(BUILDING))).alias("place", "b"))
    return listed.select("b.*", "place").withColumn("list_position", F.col("place").cast("bigint")).drop("place")


def read_template_document(spark: SparkSession, path: str) -> DataFrame:
    """Room templates from a single document, an object that maps each room type to its five ranges.

    Of a room type given twice, the last entry counts.
    """
    listed = _one_document(spark, path).select(
        F.posexplode(F.map_entries(_parsed(MapType(StringType(), RANGES)))).alias("place", "entry")
    )
    last = listed.groupBy(F.col("entry.key").alias("room_type")).agg(F.max_by("entry.value", "place").alias("ranges"))
    return last.select("room_type", "ranges.*")


def registry_documents(buildings: DataFrame) -> DataFrame:
    """Each building row as the text of a one-building registry document (column ``value``)."""
    return buildings.select(
        "building_id",
        F.to_json(F.array(F.struct(*[F.col(f.name) for f in BUILDING.fields])), {"ignoreNullFields": "false"}).alias(
            "value"
        ),
    )
