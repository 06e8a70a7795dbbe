"""Writers round-trip: Gold tables, landing appends, registry documents."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from sensorhouse.operators.silver import SILVER_COLUMNS, typed_silver
from sensorhouse.plans import landing
from sensorhouse.sources.registry import read_registry, registry_documents
from sensorhouse.settings import EVENT_FIELDS
from sensorhouse.sources.snapshots import publish_tables, published_versions, read_published
from sensorhouse.sources.tables import buildings, sensor_events
from tests.reference import assert_frame_equal_rows, data_dir


def test_tables_are_published_together(spark):
    folder = tempfile.mkdtemp(prefix="published-")
    with pytest.raises(LookupError):
        read_published(spark, folder, "rooms")
    assert publish_tables(spark, {"rooms": spark.range(3), "hours": spark.range(5)}, folder) == {"rooms": 3, "hours": 5}
    (before,) = read_published(spark, folder, "rooms")

    # The second table of this run fails after the first was written; readers keep both tables of the run before.
    broken = spark.range(4).select(F.raise_error(F.lit("made to fail")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        publish_tables(spark, {"rooms": spark.range(7), "hours": broken}, folder)
    assert [table.count() for table in read_published(spark, folder, "rooms", "hours")] == [3, 5]

    publish_tables(spark, {"rooms": spark.range(8), "hours": spark.range(0)}, folder)
    assert [table.count() for table in read_published(spark, folder, "rooms", "hours")] == [8, 0]
    assert [table.count() for table in read_published(spark, folder, "rooms", "hours", version=1)] == [3, 5]
    assert before.count() == 3
    versions = published_versions(spark, folder).orderBy("version").collect()
    assert [(row.version, row.row_counts["rooms"]) for row in versions] == [(1, 3), (2, 8)]
    assert all(row.published_at for row in versions)


def test_cleaning_silver_again_changes_nothing(spark):
    events = sensor_events(spark, data_dir("odd"))
    once = typed_silver(events)
    twice = typed_silver(once)
    assert once.select(*SILVER_COLUMNS).exceptAll(twice.select(*SILVER_COLUMNS)).count() == 0
    assert once.count() == twice.count()


def test_registry_documents_round_trip(spark):
    b = buildings(spark, data_dir("sf0.1"))
    root = os.path.join(tempfile.mkdtemp(prefix="registry-"), "docs")
    registry_documents(b).write.partitionBy("building_id").text(root)
    back = read_registry(spark, root)
    assert_frame_equal_rows(back.toPandas(), b.select(*back.columns).toPandas())


def test_registry_rejects_invalid_json(spark):
    root = tempfile.mkdtemp(prefix="registry-")
    with open(os.path.join(root, "bad.json"), "w") as fh:
        fh.write('[{"building_id": "b1", "floors": [}')
    with pytest.raises(Exception):
        read_registry(spark, root).count()


def test_registry_rejects_an_empty_document_among_others(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"building_id": "mill"}]')
    assert read_registry(spark, str(tmp_path)).count() == 1
    (tmp_path / "b.json").write_text("")
    with pytest.raises(ValueError, match="1 of 2 documents"):
        read_registry(spark, str(tmp_path))
