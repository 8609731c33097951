"""Load lifecycles on small hand-built landing, staging and control tables."""

import datetime as dt
import json
import uuid
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orbitload import schemas
from orbitload.plans import feed_load, nightly
from orbitload.sources.tables import Warehouse

TODAY = dt.date(2024, 1, 21)
START = dt.datetime(2024, 1, 20, 21, 0)


def obj(i, velocity="10.5"):
    return {"id": i, "name": f"Body {i}", "is_potentially_hazardous_asteroid": True,
            "estimated_diameter": {"meters": {"estimated_diameter_min": 1.0, "estimated_diameter_max": 2.0}},
            "close_approach_data": [{"close_approach_date": "2024-01-01", "orbiting_body": "Earth",
                                     "relative_velocity": {"kilometers_per_hour": velocity},
                                     "miss_distance": {"kilometers": "100"}}]}


def answer(rid, start, days, landed_hour, status=200, body=None):
    end = start + dt.timedelta(days=6)
    if body is None:
        body = json.dumps({"near_earth_objects": days})
    landed = dt.datetime(2024, 1, 19, landed_hour)
    return (rid, "landing-run", start, end, landed, landed, status, body)


W1, W2, W3 = dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 1, 15)


def landed_feed(spark, bad_middle=False):
    rows = [
        answer(1, W1, {"2024-01-01": [obj("a"), obj("a"), obj("b")], "2024-01-02": [obj("c")]}, 1),
        answer(2, W1, {"2024-01-01": [obj("a", "99")]}, 2),  # a later answer for a key already carried
        answer(3, W2, {"2024-01-08": [obj("d"), obj("x", "fast") if bad_middle else obj("e")]}, 3),
        answer(4, W3, {"2024-01-15": [obj("f")]}, 4),
        answer(5, W3, {}, 5, status=429, body='{"error": "quota"}'),
    ]
    if not bad_middle:
        rows = rows[:4]
    return spark.createDataFrame(rows, schemas.FEED_RESPONSES)


def warehouse(spark, mode="FULL", staged=(), ledger=()):
    wh = Warehouse(spark, f"t_{uuid.uuid4().hex[:10]}")
    wh.ensure_all()
    wh.append("load_params", spark.createDataFrame([("EXECUTION_MODE", mode)], schemas.LOAD_PARAMS))
    if staged:
        wh.append("stg_neo_daily", spark.createDataFrame(list(staged), schemas.STG_NEO_DAILY))
    if ledger:
        wh.append("run_ledger", spark.createDataFrame(list(ledger), schemas.RUN_LEDGER))
    return wh


def staged_keys(wh, run_id):
    return Counter((r.id, r.date) for r in wh.read("stg_neo_daily").where(F.col("run_id") == run_id).collect())


def ledger_row(wh, run_id):
    return wh.read("run_ledger").where(F.col("run_id") == run_id).first()


def test_full_load_then_replay_writes_nothing(spark):
    old = ("b", dt.date(2024, 1, 1), "Old name", None, None, None, None, 1.0, 1.0, None, "r0", schemas.DAILY_LOAD, START)
    wh = warehouse(spark, staged=[old])
    result = feed_load.load_feed(wh, landed_feed(spark), "r1", START, TODAY)
    assert result.succeeded and result.records_inserted == 6
    keys = staged_keys(wh, "r1")
    assert keys == Counter({("a", dt.date(2024, 1, 1)): 2, ("c", dt.date(2024, 1, 2)): 1,
                            ("d", dt.date(2024, 1, 8)): 1, ("e", dt.date(2024, 1, 8)): 1,
                            ("f", dt.date(2024, 1, 15)): 1})
    # The first answer's values win for key a; the staged b keeps its old row.
    speeds = {r.velocity_kph for r in wh.read("stg_neo_daily").where("id = 'a'").collect()}
    assert speeds == {10.5}
    row = ledger_row(wh, "r1")
    assert (row.run_status, row.records_inserted, row.run_message) == ("SUCCESS", 6, "Daily load execution")
    again = feed_load.load_feed(wh, landed_feed(spark), "r2", START, TODAY)
    assert again.succeeded and again.records_inserted == 0 and not staged_keys(wh, "r2")


def test_quarantine_sets_problems_aside(spark):
    wh = warehouse(spark)
    result = feed_load.load_feed(wh, landed_feed(spark, bad_middle=True), "r1", START, TODAY, on_problem="quarantine")
    assert result.succeeded and result.records_inserted == 6
    problems = sorted((r.response_id, r.reason) for r in wh.read("feed_quarantine").collect())
    assert problems == [(3, "bad_number"), (5, "http_error")]


def browse(rid, page, ids, total=3, landed_hour=1):
    body = json.dumps({"page": {"number": page, "total_pages": total},
                       "near_earth_objects": [{"id": i, "name": i, "close_approach_data": [{}] * 2} for i in ids]})
    landed = dt.datetime(2024, 1, 19, landed_hour)
    return (rid, "r", page, 100, landed, landed, 200, body)


def test_compact_replaces_staging_once_complete(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [("a", W1, "new", None, None, None, None, 1.0, 1.0, None, "r2", "L", t1),
            ("a", W1, "old", None, None, None, None, 1.0, 1.0, None, "r1", "L", t0),
            (None, W1, None, None, None, None, None, 1.0, 1.0, None, "r1", "L", t0),
            (None, W1, "n", None, None, None, None, 1.0, 1.0, None, "r1", "L", t0)]
    wh = warehouse(spark, staged=rows)
    compacted = nightly.compact_staging(wh).collect()
    assert sorted((r.id or "", r.name or "") for r in compacted) == [("", "n"), ("a", "old")]


def test_load_from_refined_answers_equals_load_from_raw(spark):
    from orbitload.plans import refine

    raw = warehouse(spark)
    feed_load.load_feed(raw, landed_feed(spark, bad_middle=True), "raw", START, TODAY, on_problem="quarantine")
    wh = warehouse(spark)
    assert refine.refine_feed(wh, landed_feed(spark, bad_middle=True)) == 5
    assert refine.refine_feed(wh, landed_feed(spark, bad_middle=True)) == 0
    feed_load.load_feed(wh, None, "ref", START, TODAY, on_problem="quarantine", refined=wh.read("feed_elements"))
    assert staged_keys(wh, "ref") == staged_keys(raw, "raw")
    assert sorted(r.reason for r in wh.read("feed_quarantine").collect()) == ["bad_number", "http_error"]


def test_append_that_dies_before_it_is_published_leaves_nothing(spark, monkeypatch):
    """A load killed between writing its files and publishing them; the retry stages every row once."""
    wh = warehouse(spark)
    write = wh._write

    def dies(location, version, frame):
        batch = write(location, version, frame)
        if location.endswith("stg_neo_daily"):
            raise KeyboardInterrupt
        return batch

    monkeypatch.setattr(wh, "_write", dies)
    with pytest.raises(KeyboardInterrupt):
        feed_load.load_feed(wh, landed_feed(spark), "r1", START, TODAY)
    monkeypatch.undo()
    assert wh.read("stg_neo_daily").count() == 0 and ledger_row(wh, "r1").run_status == schemas.IN_PROGRESS
    assert feed_load.load_feed(wh, landed_feed(spark), "r2", START, TODAY).records_inserted == 7
    assert wh.read("stg_neo_daily").count() == 7


def test_warehouse_tables_from_staging(spark):
    day, t0, t1 = W1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    daily = [("a", day, "old", True, 1.0, 2.0, day, 5.0, 384400.0, "Earth", "r1", "L", t0),
             ("a", day, "new", False, 1.0, 2.0, day, 9.0, 768800.0, "Earth", "r2", "L", t1),
             ("b", day, "b", True, None, None, day, 7.0, None, None, "r1", "L", t0),
             (None, day, "n", None, None, None, None, 99.0, 1.0, None, "r1", "L", t0)]
    columns = ["id", "date", "name", "is_potentially_hazardous", "est_diameter_min", "est_diameter_max", "close_approach_date",
               "velocity_kph", "miss_distance_km", "orbiting_body", "run_id", "run_name", "run_created_d"]
    rows = [tuple(row[columns.index(c)] for c in schemas.STG_NEO_DAILY.names) for row in daily]
    wh = warehouse(spark, staged=rows)
    fact = nightly.build_warehouse(wh, wh.read("stg_neo_daily"), wh.read("stg_neo_legacy"))
    # Of repeated keys, the fact keeps the row staged first and the dimension describes the last.
    assert {(r.id, r.velocity_kph, r.miss_distance_lunar, r.source_run_id) for r in fact.collect()} == {("a", 5.0, 1.0, "r1"), ("b", 7.0, None, "r1")}
    assert {(r.id, r.name, r.n_daily_rows) for r in wh.read("dim_body").collect()} == {("a", "new", 2), ("b", "b", 1)}
    assert [tuple(r) for r in wh.read("daily_summary").collect()] == [(day, 2, 2, 384400.0, 7.0)]


def test_missing_tables_are_created_once(spark):
    wh = Warehouse(spark, f"t_{uuid.uuid4().hex[:10]}")
    wh.create("load_params", spark.createDataFrame([("EXECUTION_MODE", "FULL")], schemas.LOAD_PARAMS))
    made = dict(nightly.ensure_tables(wh).collect())
    assert made == {name: name != "load_params" for name in schemas.TABLES}
    assert not any(dict(nightly.ensure_tables(wh).collect()).values()) and wh.read("load_params").count() == 1


def test_landed_answers_are_stored_in_small_row_groups(spark):
    """A task reads a row group at least; one of the default size holds a GB of answers."""
    wh = warehouse(spark)
    rows = spark.range(0, 1200, 1, 1).select(F.col("id").alias("response_id"), F.lit("{}").alias("body"))
    wh.create("large_landing", rows)
    for file in wh.read("large_landing").inputFiles():
        meta = pq.ParquetFile(file.removeprefix("file://")).metadata
        assert max(meta.row_group(i).num_rows for i in range(meta.num_row_groups)) <= 500
