"""The catalog built from a registry document and a template document."""

import json
import os

import pytest

from sensorhouse.operators.catalog import CatalogError
from sensorhouse.plans.catalog import catalog_from_documents

# Made up for the test.
ROOM = {"room_id": "r1", "name": "Den", "room_type": "lounge"}
REGISTRY = [
    {"building_id": "z", "name": "Mill", "floors": [{"floor_number": 3, "rooms": [ROOM, ROOM | {"room_id": "r2"}]}]},
    {"building_id": "a", "name": "Barn", "floors": None},
    {"building_id": "b", "name": "Shed", "floors": [{"floor_number": 0, "rooms": [ROOM | {"room_id": "r3"}]}]},
]
TEMPLATES = {"lounge": {"temperature_range": [61.5, 70], "occupancy_range": [0, 9]}}


def build(spark, folder, registry, templates):
    for name, text in (("registry.json", registry), ("templates.json", templates)):
        (folder / name).write_text(text)
    return catalog_from_documents(spark, *[str(folder / name) for name in ("registry.json", "templates.json", "catalog")])


def test_rooms_are_numbered_in_document_order(spark, tmp_path):
    rows = build(spark, tmp_path, json.dumps(REGISTRY, indent=1), json.dumps(TEMPLATES)).orderBy("device_id").collect()
    assert [(r.device_id, r.building_id, r.floor, r.room_id) for r in rows] == [
        ("sensor_0001", "z", 3, "r1"), ("sensor_0002", "z", 3, "r2"), ("sensor_0003", "b", 0, "r3")
    ]
    assert rows[0].temperature_range == [61.5, 70.0] and rows[0].occupancy_range == [0, 9]


@pytest.mark.parametrize("registry, templates", [
    ("", json.dumps(TEMPLATES)),
    (json.dumps(REGISTRY) + " more", json.dumps(TEMPLATES)),
    (json.dumps(REGISTRY) * 2, json.dumps(TEMPLATES)),
    (json.dumps(REGISTRY)[:-1], json.dumps(TEMPLATES)),
    (json.dumps(REGISTRY), json.dumps(TEMPLATES) + "]"),
    (json.dumps(REGISTRY), ""),
])
def test_a_document_that_is_not_one_json_value_fails(spark, tmp_path, registry, templates):
    with pytest.raises(Exception):
        build(spark, tmp_path, registry, templates)
    assert not os.path.exists(tmp_path / "catalog")


@pytest.mark.parametrize("registry, templates", [(REGISTRY, {"Lounge": {}}), ([], TEMPLATES)])
def test_an_incomplete_catalog_fails(spark, tmp_path, registry, templates):
    with pytest.raises(CatalogError):
        build(spark, tmp_path, json.dumps(registry), json.dumps(templates))
