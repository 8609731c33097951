"""Executor-side fetching with a fake transport: retries, landing, page bound."""

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from orbitload.plans import fetch as fetch_jobs
from orbitload.sources.fetch import BROWSE_URL, FetchSettings, fetch_feed_windows
from orbitload.session import checkpoint_root
from orbitload.streaming.fetching import REQUESTS, landed_answers, stream_requests
from orbitload.streaming.loads import read_landing_stream
from tests.test_loads import warehouse


class FlakyFeed:
    """Made-up service: the first request for each window is rate limited."""

    def __init__(self):
        self.seen = set()

    def __call__(self, url, params, timeout):
        key = (params["start_date"], params["end_date"])
        assert params["api_key"] == "secret"
        if key not in self.seen:
            self.seen.add(key)
            return 429, '{"error": "slow down"}'
        return 200, json.dumps({"near_earth_objects": {params["start_date"]: []}})


def test_feed_fetch_retries_and_keeps_secrets_out(spark):
    plan = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 1, 7)), (dt.date(2024, 1, 8), dt.date(2024, 1, 9))],
                                 "window_start date, window_end date")
    settings = FetchSettings(transport=FlakyFeed(), secret_params={"api_key": "secret"}, retries=2, backoff=0.0, concurrency=2)
    rows = fetch_feed_windows(plan, "run-1", settings).collect()
    assert sorted((r.window_start.day, r.http_status) for r in rows) == [(1, 200), (8, 200)]
    assert all("secret" not in (r.body or "") for r in rows) and len({r.response_id for r in rows}) == 2


class Catalogue:
    """Made-up catalogue of 5 pages."""

    def __call__(self, url, params, timeout):
        page = params["page"]
        return 200, json.dumps({"page": {"number": page, "total_pages": 5}, "near_earth_objects": []})


def test_catalogue_fetch_stops_at_last_page(spark):
    wh = warehouse(spark, mode="DELTA", ledger=[("x", "NEO_LEGACY_LOAD", "SUCCESS", "ok", 1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1))])
    wh.append("stg_neo_legacy", spark.range(350).select(
        F.col("id").cast("string").alias("id"), *[F.lit(None).alias(c) for c in ["name", "absolute_magnitude_h", "is_potentially_hazardous", "est_diameter_min", "est_diameter_max"]],
        F.lit(0).cast("bigint").alias("n_close_approaches"), F.lit("r").alias("run_id"), F.lit("L").alias("run_name"),
        F.lit(dt.datetime(2024, 1, 1)).alias("run_created_d")))
    landed = fetch_jobs.fetch_catalogue(wh, "run-2", FetchSettings(transport=Catalogue(), url=BROWSE_URL, backoff=0.0))
    assert sorted(r.page_requested for r in landed.collect()) == [3, 4]


class Counting:
    """Made-up service that notes each request in a file of its own."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, url, params, timeout):
        name = "-".join(str(params[k]) for k in sorted(params) if k != "size")
        with open(os.path.join(self.folder, f"{name}.{uuid.uuid4().hex}"), "w"):
            return (500, None) if name == "3" else (200, name)


def test_a_stopped_stream_of_requests_asks_nothing_twice(spark, tmp_path, monkeypatch):
    wh, plan = warehouse(spark), str(tmp_path / "plan")
    asked = lambda: sorted(name.split(".")[0] for name in os.listdir(tmp_path / "log"))
    os.mkdir(tmp_path / "log")
    service = FetchSettings(transport=Counting(str(tmp_path / "log")), retries=0, concurrency=2)

    def run():
        requests = read_landing_stream(spark, plan, REQUESTS, 1)
        stream_requests(wh, requests, "s", service, service, f"{checkpoint_root(spark)}/test-checkpoints/{wh.namespace}")

    day = lambda n: dt.date(2024, 1, n)
    add = lambda *rows: spark.createDataFrame(rows, REQUESTS).coalesce(1).write.mode("append").parquet(plan)
    add((day(1), day(7), None), (day(1), day(7), None), (None, None, 2))
    run()
    add((day(1), day(7), None), (day(8), day(8), None), (None, None, 3))
    append = wh.append

    def killed(name, frame, **options):
        if name == "browse_responses":
            raise RuntimeError("killed")
        append(name, frame, **options)

    monkeypatch.setattr(wh, "append", killed)
    with pytest.raises(Exception, match="killed"):
        run()
    monkeypatch.setattr(wh, "append", append)
    run()
    run()
    assert asked() == ["2", "2024-01-07-2024-01-01", "2024-01-08-2024-01-08", "3"]
    rows = sorted((r.service, r.page, r.http_status, r.body) for r in landed_answers(wh).collect())
    assert rows == [("browse", 2, 200, "2"), ("browse", 3, 500, None), ("feed", None, 200, "2024-01-07-2024-01-01"),
                    ("feed", None, 200, "2024-01-08-2024-01-08")]
