"""Archiving, warehouse refreshes and field drift against plain-Python versions and full rebuilds."""

import datetime as dt
import os
import uuid

import pytest

from orbitload import schemas
from orbitload.operators.fields import count_fields
from orbitload.plans import  upkeep
from orbitload.plans.feed_load import rebuild_staging_from_landing
from orbitload.sources.tables import Warehouse

FOLDERS = pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
WAREHOUSE = {"fact_close_approach": ["id", "date"], "dim_body": ["id"], "daily_summary": ["date"]}


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, f"u_{uuid.uuid4().hex[:10]}")


def contents(warehouse):
    return {name: [r.asDict() for r in warehouse.read(name).collect()] for name in WAREHOUSE}


def differences(before, after):
    """Rows of the warehouse that are new or hold other values, told from both states."""
    for name, keys in WAREHOUSE.items():
        old = {tuple(r[k] for k in keys): r for r in before[name]}
        for row in after[name]:
            key = tuple(row[k] for k in keys)
            if old.get(key) != row:
                yield name, row["id"] if "id" in keys else None, row["date"] if "date" in keys else None, "update" if key in old else "insert"


def test_an_archive_job_that_died_is_repeated(spark, warehouse):
    at = dt.datetime(2024, 1, 1)
    # Answers made up for this test: three empty ones for one window, one error.
    rows = [(i, "r", dt.date(2024, 1, 1), dt.date(2024, 1, 7), at, at + dt.timedelta(hours=i), status, '{"near_earth_objects": {}}')
            for i, status in ((1, 200), (2, 200), (3, 200), (4, 500))]
    landed = spark.createDataFrame(rows + rows[:1], schemas.FEED_RESPONSES)
    warehouse.create("feed_responses", landed)
    warehouse.create("feed_responses_archive", landed.where("response_id = 2"))
    upkeep.archive_feed_landing(warehouse)
    assert [r.response_id for r in warehouse.read("feed_responses").collect()] == [3]
    assert sorted(r.response_id for r in warehouse.read("feed_responses_archive").collect()) == [1, 2, 4]


def test_paths_of_nested_fields():
    assert sorted(count_fields('[{"a": {"b": [1, [true, null]]}, "A": 2.5}, {"a": "x"}, 7, [{"c": 1}]]')) == [
        ("A", "number", 1), ("a", "object", 1), ("a", "string", 1), ("a.b", "array", 1),
        ("a.b[]", "array", 1), ("a.b[]", "number", 1), ("a.b[][]", "boolean", 1), ("a.b[][]", "null", 1)]
    assert count_fields(None) == count_fields("[]") == []
