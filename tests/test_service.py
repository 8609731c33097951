"""The services as Spark data sources, over made-up services that log what they are asked."""

import datetime as dt
import json

from orbitload import schemas
from orbitload.operators.flatten import flatten_feed
from orbitload.sources.fetch import FetchSettings
from orbitload.sources.service import catalogue_source, feed_source


class LoggedService:
    """Made-up service: writes each request to a folder and answers with one body for each window."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __call__(self, url, params, timeout):
        with open(f"{self.folder}/log", "a") as log:
            log.write(json.dumps(params) + "\n")
        approach = {"close_approach_date": "2024-01-01", "relative_velocity": {"kilometers_per_hour": "1"}, "miss_distance": {"kilometers": "2"}}
        return 200, json.dumps({"near_earth_objects": {params.get("start_date", ""): [{"id": "7", "close_approach_data": [approach]}]}})

    def asked(self, *names):
        with open(f"{self.folder}/log") as log:
            return sorted(tuple(json.loads(line)[n] for n in names) for line in log)


def test_feed_windows_in_a_batch(spark, tmp_path):
    service = LoggedService(tmp_path)
    spark.dataSource.register(feed_source(FetchSettings(transport=service, backoff=0.0), "run-1", lambda: dt.date(2024, 1, 16)))
    answers = spark.read.format("neo_feed").option("start_date", "2024-01-01").load()
    assert answers.schema == schemas.FEED_RESPONSES and answers.rdd.getNumPartitions() == 3
    answers.coalesce(1).write.parquet(f"{tmp_path}/landed")
    assert service.asked("start_date", "end_date") == [("2024-01-01", "2024-01-07"), ("2024-01-08", "2024-01-14"), ("2024-01-15", "2024-01-16")]
    landed = spark.read.parquet(f"{tmp_path}/landed")
    assert sorted(r.date.day for r in flatten_feed(landed).collect()) == [1, 8, 15]
    assert {r.run_id for r in landed.collect()} == {"run-1"}
    assert spark.read.format("neo_feed").option("start_date", "2024-02-01").load().count() == 0


def test_catalogue_pages_in_a_batch(spark, tmp_path):
    service = LoggedService(tmp_path)
    spark.dataSource.register(catalogue_source(FetchSettings(transport=service, backoff=0.0), "run-1", page_size=20))
    rows = spark.read.format("neo_browse").options(first_page=4, pages=2).load().collect()
    assert sorted((r.page_requested, r.page_size, r.http_status) for r in rows) == [(4, 20, 200), (5, 20, 200)]
    assert service.asked("page", "size") == [(4, 20), (5, 20)]


def test_a_feed_stream_that_starts_again_asks_for_new_days_only(spark, tmp_path):
    service, today = LoggedService(tmp_path), tmp_path / "today"

    def run(day):
        today.write_text(day)
        spark.dataSource.register(feed_source(FetchSettings(transport=service, backoff=0.0), "s", lambda: dt.date.fromisoformat(today.read_text())))
        answers = spark.readStream.format("neo_feed").option("start_date", "2024-01-01").load()
        query = answers.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(
            availableNow=True).start(f"{tmp_path}/landed")
        query.awaitTermination()

    for day in ("2024-01-09", "2024-01-09", "2024-01-11"):
        run(day)
    windows = [("2024-01-01", "2024-01-07"), ("2024-01-08", "2024-01-09"), ("2024-01-10", "2024-01-11")]
    assert service.asked("start_date", "end_date") == windows
    landed = spark.read.parquet(f"{tmp_path}/landed").collect()
    assert sorted((str(r.window_start), str(r.window_end)) for r in landed) == windows
