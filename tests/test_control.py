"""Execution mode, cursors, request plans and ledger merges."""

import datetime as dt

import pytest

from orbitload import schemas
from orbitload.operators import control
from orbitload.functions import tile_windows


def params(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.LOAD_PARAMS)


def ledger(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.RUN_LEDGER)


@pytest.mark.parametrize("value,is_full", [("FULL", True), ("full", True), ("Full", True),
                                           ("FULL ", False), ("DELTA", False), ("other", False), (None, False)])
def test_mode_spelling(spark, value, is_full):
    mode = control.resolve_mode(params(spark, ("EXECUTION_MODE", value), ("execution_mode", "FULL")))
    assert mode.is_full is is_full


def test_mode_missing_or_conflicting(spark):
    with pytest.raises(control.ControlError):
        control.resolve_mode(params(spark, ("execution_mode", "FULL")))
    with pytest.raises(control.ControlError):
        control.resolve_mode(params(spark, ("EXECUTION_MODE", "FULL"), ("EXECUTION_MODE", "DELTA")))


def run(run_id, status, end, name=schemas.DAILY_LOAD, start=None):
    return (run_id, name, status, None, 0, start or dt.datetime(2025, 6, 1), end)


def test_start_day_follows_wall_clock(spark):
    delta = control.Mode("DELTA", False)
    # A run that began before midnight and ended after it moves the start past the next day.
    rows = ledger(spark, run("a", "SUCCESS", dt.datetime(2025, 6, 22, 0, 3), start=dt.datetime(2025, 6, 21, 23, 58)),
                  run("b", "FAILED", dt.datetime(2025, 6, 23, 1, 0)),
                  run("c", "SUCCESS", dt.datetime(2025, 6, 30), name="NEO_DAILY_LOAD "))
    assert control.resolve_start(delta, rows) == dt.date(2025, 6, 23)
    assert control.resolve_start(delta, rows, lookback_days=1) == dt.date(2025, 6, 22)
    assert control.resolve_start(control.Mode("full", True), rows) == dt.date(2015, 9, 7)
    with pytest.raises(control.ControlError):
        control.resolve_start(delta, ledger(spark, run("b", "FAILED", dt.datetime(2025, 6, 23))))


def test_windows_tile_the_range(spark):
    full = control.plan_windows(spark, dt.date(2015, 9, 7), dt.date(2015, 9, 22), True).collect()
    assert [(r[0].day, r[1].day) for r in full] == [(7, 13), (14, 20), (21, 22)]
    days = control.plan_windows(spark, dt.date(2025, 6, 22), dt.date(2025, 6, 24), False).collect()
    assert [r[0].day for r in days] == [22, 23, 24]
    assert control.plan_windows(spark, dt.date(2025, 6, 25), dt.date(2025, 6, 24), False).count() == 0
    assert control.plan_windows(spark, dt.date(2025, 6, 25), dt.date(2025, 6, 24), True).count() == 0


def test_tiling_property(spark):
    from pyspark.sql import functions as F
    start, end = dt.date(2020, 1, 1), dt.date(2020, 3, 17)
    frame = spark.createDataFrame([(start, end)], "s date, e date")
    windows = frame.select(F.explode(tile_windows(F.col("s"), F.col("e"), 7)).alias("w")).select("w.*").collect()
    covered = []
    for w in windows:
        d = w.window_start
        while d <= w.window_end:
            covered.append(d)
            d += dt.timedelta(days=1)
    assert covered == [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def test_pages_and_resume(spark):
    assert [r.page for r in control.plan_pages(spark, 2, 20).collect()] == [2, 3, 4]
    assert [r.page for r in control.plan_pages(spark, 19, 20).collect()] == [19]
    assert control.plan_pages(spark, 20, 20).count() == 0
    staged = spark.range(250)
    ok = ledger(spark, run("x", "SUCCESS", dt.datetime(2025, 1, 1), name=schemas.LEGACY_LOAD))
    assert control.resume_page(control.Mode("delta", False), ok, staged) == 2
    assert control.resume_page(control.Mode("FULL ", False), ok, staged) == 0
    assert control.resume_page(control.Mode("DELTA", False), ledger(spark, run("y", "FAILED", None, name=schemas.LEGACY_LOAD)), staged) == 0


def test_merge_overwrites_with_nulls_and_inserts_nothing(spark):
    rows = ledger(spark, ("a", "L", "IN PROGRESS", None, 0, dt.datetime(2025, 1, 1), None),
                  ("a", "L", "IN PROGRESS", None, 0, dt.datetime(2025, 1, 1), None),
                  ("b", "L", "SUCCESS", "ok", 5, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)))
    message = "é" * 250  # made up: a long non-ASCII error text
    closures = spark.createDataFrame([("a", "FAILED", message, None, dt.datetime(2025, 1, 3)),
                                      ("b", "FAILED", None, None, None),
                                      ("zz", "SUCCESS", "x", 1, None)], schemas.RUN_CLOSURES)
    merged = sorted(control.merge_closures(rows, control.distinct_closures(closures)).collect())
    assert len(merged) == 3
    assert merged[0].run_status == "FAILED" and merged[0].run_message == "é" * 200 and merged[0].records_inserted is None
    assert merged[2].run_message is None and merged[2].run_end_ts is None
    conflicting = spark.createDataFrame([("a", "FAILED", "x", 1, None), ("a", "SUCCESS", "x", 1, None)], schemas.RUN_CLOSURES)
    with pytest.raises(control.ControlError):
        control.distinct_closures(conflicting)


def test_promote_mode(spark):
    p = params(spark, ("EXECUTION_MODE", "full"), ("execution_mode", "FULL"), ("PAGE_SIZE", "100"))
    promoted = dict(control.promote_mode(p, True).collect())
    assert promoted == {"EXECUTION_MODE": "DELTA", "execution_mode": "FULL", "PAGE_SIZE": "100"}
    assert dict(control.promote_mode(p, False).collect())["EXECUTION_MODE"] == "full"
    spaced = params(spark, ("EXECUTION_MODE", "FULL "))
    assert dict(control.promote_mode(spaced, True).collect())["EXECUTION_MODE"] == "FULL "


def test_refresh_start(spark):
    assert control.refresh_start(params(spark, ("s_full_refresh_date_ts", "2021-01-01 00:00:00"))) == dt.date(2021, 1, 1)
    assert control.refresh_start(params(spark, ("s_full_refresh_date_ts", "2021-02-03"))) == dt.date(2021, 2, 3)
    assert control.refresh_start(params(spark, ("s_full_refresh_date_ts", "soon"))) == dt.date(2015, 9, 7)
    assert control.refresh_start(params(spark, ("other", "x"))) == dt.date(2015, 9, 7)
