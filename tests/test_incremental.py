"""Anti-joins, the staged indicator and first-answer-wins rules."""

import datetime as dt

from orbitload.operators import incremental

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def test_anti_join_is_null_safe_and_keeps_repeats(spark):
    batch = spark.createDataFrame([("1", D1, "a"), ("1", D1, "a"), ("1", D2, "b"), (None, D1, "c"), ("1 ", D1, "d")],
                                  "id string, date date, name string")
    staged = spark.createDataFrame([("1", D1, "old"), (None, D1, "x")], "id string, date date, name string")
    kept = sorted(incremental.anti_join(batch, staged, ["id", "date"]).collect())
    assert [(r.id, r.date) for r in kept] == [("1", D2), ("1 ", D1)]
    strict = incremental.anti_join(batch, staged, ["id", "date"], null_safe=False).collect()
    assert len(strict) == 3  # the NULL id never matches without null safety


def test_indicator_law(spark):
    batch = spark.createDataFrame([("1", D1), ("1", D1), ("2", D1), (None, D1)], "id string, date date")
    staged = spark.createDataFrame([("1", D1), ("1", D1), (None, D1)], "id string, date date")
    tagged = incremental.staged_indicator(batch, staged, ["id", "date"]).collect()
    assert len(tagged) == 4
    left_only = sorted((r.id, r.date) for r in tagged if r.staged == "left_only")
    anti = sorted((r.id, r.date) for r in incremental.anti_join(batch, staged, ["id", "date"]).collect())
    assert left_only == anti == [("2", D1)]


def test_first_landed_wins(spark):
    t1, t2 = dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 1, 2)
    rows = [("1", D1, t2, 10), ("1", D1, t1, 11), ("1", D1, t1, 11), ("1", D1, t1, 12), (None, D1, t2, 10), (None, D1, t1, 12)]
    frame = spark.createDataFrame(rows, "id string, date date, landed_at timestamp_ntz, response_id bigint")
    kept = sorted((r.id or "", r.response_id) for r in incremental.first_landed_wins(frame, ["id", "date"]).collect())
    assert kept == [("", 12), ("1", 11), ("1", 11)]


def test_first_page_wins(spark):
    t1, t2 = dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 1, 2)
    rows = [("1", 0, t2, 5), ("1", 0, t1, 6), ("1", 1, t1, 1), ("2", 1, t1, 1), ("2", 1, t1, 1)]
    frame = spark.createDataFrame(rows, "id string, page bigint, landed_at timestamp_ntz, response_id bigint")
    kept = sorted((r.id, r.page, r.response_id) for r in incremental.first_page_wins(frame).collect())
    assert kept == [("1", 0, 6), ("2", 1, 1), ("2", 1, 1)]


def test_lineage_goes_last(spark):
    frame = spark.createDataFrame([("1", D1)], "id string, date date")
    stamped = incremental.stamp_lineage(frame, "r", "NEO_DAILY_LOAD", dt.datetime(2024, 1, 1))
    assert stamped.columns == ["id", "date", "run_id", "run_name", "run_created_d"]
    assert dict(stamped.dtypes)["run_created_d"] == "timestamp_ntz"
