"""Parsing and validation against a plain-Python decoder, and edge cases."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from orbitload import schemas
from orbitload.functions import is_decimal_text
from orbitload.functions.time import ntz
from orbitload.operators import flatten, parse

FEED_KEYS = ["response_id", "id", "date", "name", "est_diameter_min", "est_diameter_max",
             "is_potentially_hazardous", "close_approach_date", "velocity_kph", "miss_distance_km", "orbiting_body"]
BROWSE_KEYS = ["response_id", "page", "id", "name", "absolute_magnitude_h", "is_potentially_hazardous",
               "est_diameter_min", "est_diameter_max", "n_close_approaches"]


def feed_answer(response_id, body, status=200, window=(dt.date(2024, 1, 1), dt.date(2024, 1, 7)), landed=None):
    landed = landed or dt.datetime(2024, 1, 8, 1, 0, 0)
    text = body if isinstance(body, str) or body is None else json.dumps(body, ensure_ascii=False)
    return (response_id, "run-a", window[0], window[1], landed, landed, status, text)


def obj(i, velocity="45000.5", distance="750000.25", **extra):
    o = {
        "id": i, "name": f"Body {i}", "is_potentially_hazardous_asteroid": False,
        "estimated_diameter": {"meters": {"estimated_diameter_min": 10, "estimated_diameter_max": 22.5}},
        "close_approach_data": [{"close_approach_date": "2024-01-01",
                                 "relative_velocity": {"kilometers_per_hour": velocity},
                                 "miss_distance": {"kilometers": distance}, "orbiting_body": "Earth"}],
    }
    o.update(extra)
    return o


def test_feed_edge_cases(spark):
    decomposed = "Café "  # made up: a decomposed accent and a trailing space
    answers = [
        feed_answer(1, {"near_earth_objects": {"2024-01-01": [
            obj("1"), obj(None), obj("2", velocity="fast"), obj("3", velocity=""),
            obj("4", close_approach_data=[]), obj("5", velocity="+.5e3", distance="-1."),
            obj("6", name=decomposed), obj("7", estimated_diameter=None),
        ], "2023-12-25": [obj("8")], "2024-01-02": []}}),
        feed_answer(2, '{"near_earth_objects": {"2024-01-0'),  # cut off
        feed_answer(3, {"code": 429}, status=429),
        feed_answer(4, {"message": "no data"}),
        feed_answer(5, None, status=None),
        feed_answer(6, [1, 2]),
    ]
    frame = spark.createDataFrame(answers, schemas.FEED_RESPONSES)
    rows = {r["id"]: r for r in flatten.flatten_feed(frame).collect()}
    assert set(rows) == {"1", "5", "6", "7", "8"}
    assert rows["5"]["velocity_kph"] == 500.0 and rows["5"]["miss_distance_km"] == -1.0
    assert rows["6"]["name"] == decomposed
    assert rows["7"]["est_diameter_min"] is None
    assert rows["8"]["date"] == dt.date(2023, 12, 25)
    reasons = {(r["response_id"], r["position"]): r["reason"] for r in flatten.validate_feed_responses(frame).collect()}
    assert reasons == {
        (1, 1): "missing_id", (1, 2): "bad_number", (1, 3): "bad_number", (1, 4): "no_approach",
        (2, None): "bad_json", (3, None): "http_error", (4, None): "no_envelope",
        (5, None): "no_response", (6, None): "no_envelope",
    }
    days = {(r["response_id"], r["date"]): (r["n_objects"], r["in_window"]) for r in flatten.explode_day_map(frame).collect()}
    assert days == {(1, dt.date(2024, 1, 1)): (8, True), (1, dt.date(2023, 12, 25)): (1, False), (1, dt.date(2024, 1, 2)): (0, True)}


def test_landed_copies_count_once(spark):
    answer = feed_answer(7, {"near_earth_objects": {"2024-01-01": [obj("1"), obj("1")]}})
    frame = spark.createDataFrame([answer, answer], schemas.FEED_RESPONSES)
    # Repeats inside one answer stay; the landed copy of the answer does not add rows.
    assert flatten.flatten_feed(frame).count() == 2


def browse_answer(response_id, body, page_requested=0, status=200):
    landed = dt.datetime(2024, 1, 8, 1, 0, 0)
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (response_id, "run-b", page_requested, 100, landed, landed, status, text)


def test_browse_edge_cases(spark):
    good = {"id": "1", "name": "A", "absolute_magnitude_h": 18.2, "close_approach_data": []}
    answers = [
        browse_answer(1, {"page": {"number": 0, "total_pages": 2, "total_elements": 150},
                          "near_earth_objects": [good, {"id": None, "close_approach_data": []}, {"id": "2"}]}),
        browse_answer(2, {"page": {"number": 1.5, "total_pages": 2}, "near_earth_objects": []}, 1),
        browse_answer(3, {"near_earth_objects": []}, 1),
        browse_answer(4, {"page": {"number": 1, "total_pages": 2}, "near_earth_objects": {}}, 1),
    ]
    frame = spark.createDataFrame(answers, schemas.BROWSE_RESPONSES)
    rows = flatten.flatten_browse(frame).collect()
    assert [(r["id"], r["page"], r["n_close_approaches"]) for r in rows] == [("1", 0, 0)]
    reasons = {(r["response_id"], r["position"]): r["reason"] for r in flatten.validate_browse_responses(frame).collect()}
    assert reasons == {(1, 1): "missing_id", (1, 2): "no_approach_array", (2, None): "no_page",
                       (3, None): "no_page", (4, None): "no_envelope"}
    meta = {r["response_id"]: r for r in flatten.page_metadata(frame).collect()}
    assert meta[1]["total_elements"] == 150 and meta[1]["n_objects"] == 3 and meta[1]["matches"] is True
    assert meta[2]["page_number"] is None and meta[2]["matches"] is None
    assert meta[4]["n_objects"] is None


def test_whole_body_counts(spark):
    good = '{"near_earth_objects": {"2024-01-01": []}}'
    bodies = [good, good + " x", good + "]", good + "," + good, '{"a": 1, "a": 2, "near_earth_objects": {}}', "[" + good, "", "null", " " + good + "\n"]
    rows = [(i, 200, body) for i, body in enumerate(bodies)]
    frame = spark.createDataFrame(rows, "response_id long, http_status int, body string")
    reasons = [r.response_reason for r in parse.feed_documents(frame).orderBy("response_id").collect()]
    assert reasons == [None, "bad_json", "bad_json", "bad_json", None, "bad_json", "bad_json", "no_envelope", None]


def test_numbers_end_with_the_text(spark):
    frame = spark.createDataFrame([("10",), ("10\n",), ("1e3",), ("+.5",)], "t string")
    assert [r[0] for r in frame.select(is_decimal_text(frame.t)).collect()] == [True, False, True, True]


def test_time_literals_do_not_depend_on_the_machine(spark, monkeypatch):
    for zone in ("America/New_York", "Asia/Tokyo"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        value = spark.range(1).select(ntz(dt.datetime(2024, 1, 1, 3, 4, 5, 6)).cast("string")).first()[0]
        assert value == "2024-01-01 03:04:05.000006"
    monkeypatch.undo()
    time.tzset()


def test_a_broken_large_body_is_bad_json_and_a_whole_one_loads(spark):
    # Bodies of 25 MB made up of one object repeated, whole or with an end that breaks them.
    head, record = '{"near_earth_objects": {"2024-01-01": [', '{"id": "abc", "v": 123.5},'
    rows = spark.createDataFrame([(1, "1]}}"), (2, "1]"), (3, "1]}} x"), (4, '1]}},"end of body"')], "response_id long, tail string").coalesce(1)
    frame = rows.select("response_id", F.lit(200).alias("http_status"),
                        F.concat(F.lit(head), F.repeat(F.lit(record), 25_000_000 // len(record)), "tail").alias("body"))
    reasons = {r.response_id: r.response_reason for r in parse.feed_documents(frame).select("response_id", "response_reason").collect()}
    assert reasons == {1: None, 2: "bad_json", 3: "bad_json", 4: "bad_json"}


def test_a_valid_body_beyond_the_parser_stops_the_job_by_name(spark, monkeypatch):
    monkeypatch.setattr(parse, "LARGE_BODY", 0)
    # A parser that takes nothing stands in for one that a body is too large for.
    monkeypatch.setattr(F, "try_parse_json", lambda _: F.lit(None).cast("variant"))
    frame = lambda body: spark.createDataFrame([(7, 200, body)], "response_id long, http_status int, body string")
    with pytest.raises(Exception, match="answer 7 is too large to parse"):
        parse.feed_documents(frame('{"near_earth_objects": {}}')).collect()
    assert parse.feed_documents(frame('{"near_earth_objects": {')).first().response_reason == "bad_json"


def test_scans_hold_few_bodies_at_once(spark):
    """By default a task holds 4,096 rows, too many for answers of hundreds of kB."""
    size = "spark.sql.parquet.columnarReaderBatchSize"
    spark.conf.set(size, "4096")
    parse.parsed_bodies(spark.createDataFrame([], schemas.FEED_RESPONSES))
    assert int(spark.conf.get(size)) == parse.BODIES_READ


def test_a_body_is_read_in_one_step(spark):
    """Every further step would copy a large body, or its parsed form, into rows of its own."""
    documents = parse.feed_documents(spark.createDataFrame([feed_answer(1, {"near_earth_objects": {}})], schemas.FEED_RESPONSES))
    plan = documents._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate") == 1 and documents.first().response_reason is None
