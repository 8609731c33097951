"""Streams equal the batch result, whatever the micro-batch boundaries, and
a second invocation adds nothing."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orbitload import schemas
from orbitload.plans import feed_load
from orbitload.session import checkpoint_root
from orbitload.streaming import loads as stream_loads
from orbitload.streaming import monitors
from tests.test_loads import START, browse, landed_feed, warehouse


def landing(spark, frame, order, slices):
    import uuid
    from pyspark.sql import Window

    folder = f"{checkpoint_root(spark)}/test-landing/{uuid.uuid4().hex}"
    tiled = frame.withColumn("_s", F.ntile(slices).over(Window.orderBy(*order)))
    for i in range(1, slices + 1):
        tiled.where(F.col("_s") == i).drop("_s").coalesce(1).write.mode("append").parquet(folder)
    return folder


def rows(wh, run_id):
    return Counter(tuple(r)[:10] for r in wh.read("stg_neo_daily").where(F.col("run_id") == run_id).collect())


def test_stream_feed_load_equals_batch_and_restarts_cleanly(spark):
    feed = landed_feed(spark, bad_middle=True)
    copies = feed.unionByName(feed.where("response_id = 1"))  # a landed copy in a later file
    batch = warehouse(spark)
    feed_load.load_feed(batch, feed, "b", START, None, on_problem="quarantine")

    wh = warehouse(spark)
    folder = landing(spark, copies, ["landed_at", "response_id"], 3)
    checkpoint = f"{checkpoint_root(spark)}/test-checkpoints/{wh.namespace}"
    source = stream_loads.read_landing_stream(spark, folder, schemas.FEED_RESPONSES, 1)
    written = stream_loads.stream_feed_load(wh, source, "s", START, checkpoint)
    assert rows(wh, "s") == rows(batch, "b") and written == sum(rows(wh, "s").values())
    problems = sorted((r.response_id, r.reason) for r in wh.read("feed_quarantine").collect())
    assert problems == [(3, "bad_number"), (5, "http_error")]

    again = stream_loads.read_landing_stream(spark, folder, schemas.FEED_RESPONSES, 1)
    assert stream_loads.stream_feed_load(wh, again, "s2", START, checkpoint) == 0
    assert wh.read("feed_quarantine").count() == 2


@pytest.mark.parametrize("stop_at", ["feed_quarantine", "stg_neo_daily", "feed_stream_seen"])
@pytest.mark.parametrize("published", [False, True])
def test_a_stream_stopped_between_its_writes_ends_as_if_it_was_not(spark, monkeypatch, stop_at, published):
    feed = landed_feed(spark, bad_middle=True)
    folder = landing(spark, feed, ["landed_at", "response_id"], 2)

    def contents(wh):
        read = lambda name, *columns: Counter(map(tuple, wh.read(name).select(*columns).collect()))
        return (read("stg_neo_daily", *schemas.DAILY_COLUMNS), read("feed_quarantine", "response_id", "date", "position", "reason"),
                read("feed_stream_seen", "response_id"))

    def load(wh, run):
        source = stream_loads.read_landing_stream(spark, folder, schemas.FEED_RESPONSES, 1)
        return stream_loads.stream_feed_load(wh, source, run, START, f"{checkpoint_root(spark)}/test-checkpoints/{wh.namespace}")

    whole, stopped = warehouse(spark), warehouse(spark)
    total, append, writes = load(whole, "w"), stopped.append, 0

    def killed(name, frame, **options):
        nonlocal writes
        writes += name == stop_at
        if name == stop_at and writes == 2:  # in the second micro-batch
            if published:
                append(name, frame, **options)
            raise RuntimeError("killed")
        append(name, frame, **options)

    monkeypatch.setattr(stopped, "append", killed)
    with pytest.raises(Exception, match="killed"):
        load(stopped, "s1")
    monkeypatch.setattr(stopped, "append", append)
    load(stopped, "s2")
    assert contents(stopped) == contents(whole)
    ledger = {r.run_id: (r.run_status, r.records_inserted) for r in stopped.read("run_ledger").collect()}
    assert ledger["s1"][0] == schemas.FAILED and ledger["s2"][0] == schemas.SUCCESS
    staged = Counter(r.run_id for r in stopped.read("stg_neo_daily").collect())
    assert ledger["s2"][1] == staged["s2"] and staged["s1"] + staged["s2"] == total


def test_a_catalogue_stream_keeps_parsed_objects_and_no_bodies(spark, monkeypatch):
    pages = spark.createDataFrame([browse(i, i, [f"b{i}"], 8) for i in range(8)], schemas.BROWSE_RESPONSES)
    note = F.repeat(F.format_string("%08d", "response_id"), 50_000)  # 400 kB for each answer
    pages = pages.withColumn("body", F.concat(F.lit('{"note": "'), note, F.lit('", '), F.substring("body", 2, 1_000_000)))
    wh = warehouse(spark)
    append, kept = wh.append, []

    def stored():
        return sum(rdd.memSize() + rdd.diskSize() for rdd in spark.sparkContext._jsc.sc().getRDDStorageInfo())

    def seen(name, frame, **options):
        append(name, frame, **options)
        kept.append(stored())

    before = stored()
    monkeypatch.setattr(wh, "append", seen)
    source = stream_loads.read_landing_stream(spark, landing(spark, pages, ["landed_at", "response_id"], 1), schemas.BROWSE_RESPONSES)
    assert stream_loads.stream_catalog_load(wh, source, "s", START) == 8
    assert before < max(kept) < before + 400_000


def test_stream_close_runs_matches_batch_merge(spark):
    from orbitload.operators.control import distinct_closures, merge_closures

    ledger = [("a", "L", "IN PROGRESS", None, 0, dt.datetime(2024, 1, 1), None),
              ("b", "L", "IN PROGRESS", None, 0, dt.datetime(2024, 1, 1), None)]
    closures = spark.createDataFrame([("a", "SUCCESS", "ok", 3, dt.datetime(2024, 1, 2)),
                                      ("a", "SUCCESS", "ok", 3, dt.datetime(2024, 1, 2)),
                                      ("b", "FAILED", "x" * 300, None, None),
                                      ("c", "SUCCESS", "ok", 1, None)], schemas.RUN_CLOSURES)
    wh = warehouse(spark, ledger=ledger)
    folder = landing(spark, closures, ["run_id"], 3)
    source = stream_loads.read_landing_stream(spark, folder, schemas.RUN_CLOSURES, 1)
    streamed = sorted(monitors.stream_close_runs(wh, source).collect())
    expected = sorted(merge_closures(spark.createDataFrame(ledger, schemas.RUN_LEDGER), distinct_closures(closures)).collect())
    assert streamed == expected


def test_fetch_health_and_first_hazard(spark):
    feed = landed_feed(spark, bad_middle=True)
    wh = warehouse(spark)
    folder = landing(spark, feed, [F.col("landed_at").desc()], 3)
    health = monitors.stream_fetch_health(wh, stream_loads.read_landing_stream(spark, folder, schemas.FEED_RESPONSES, 1))
    got_health = sorted((r.hour.hour, r.status_class, r.n_responses, r.n_late) for r in health.collect())
    assert got_health == [(1, "2xx", 1, 0), (2, "2xx", 1, 0), (3, "2xx", 1, 0), (4, "2xx", 1, 0), (5, "4xx", 1, 0)]
    first = monitors.stream_hazard_first_seen(wh, stream_loads.read_landing_stream(spark, folder, schemas.FEED_RESPONSES, 1))
    got = {r.id: r.first_response_id for r in first.collect()}
    assert got == {"a": 1, "b": 1, "c": 1, "d": 3, "f": 4}
