"""The combined job against made-up services, undoing loads, and comparing both services."""

import datetime as dt
import json

import pytest

from orbitload import schemas
from orbitload.__main__ import main
from orbitload.plans.fetch_load import fetch_and_load
from orbitload.plans.nightly import roll_back_loads
from orbitload.sources.fetch import BROWSE_URL, FEED_URL, FetchSettings
from orbitload.sources.tables import Warehouse, rows_of_run
from tests.test_loads import START, ledger_row, obj, warehouse

LAST = dt.datetime(2024, 1, 1, 22)
EARLIER = [("p", schemas.DAILY_LOAD, "SUCCESS", "ok", 1, LAST, LAST)]


def page_object(name):
    return {"id": name, "name": name, "absolute_magnitude_h": 20.1, "is_potentially_hazardous_asteroid": False,
            "estimated_diameter": {"meters": {"estimated_diameter_min": 1.0, "estimated_diameter_max": 2.0}},
            "close_approach_data": []}


def services(url, params, timeout):
    if url == BROWSE_URL:
        objects = [["a", "a", "b"], ["b", "c"]][params["page"]]
        return 200, json.dumps({"page": {"number": params["page"], "total_pages": 2}, "near_earth_objects": list(map(page_object, objects))})
    day = params["start_date"]
    if day == "2024-01-04":
        return 404, "{}"
    # Each answer repeats an object of the first day.
    found = {"2024-01-02": [obj("a"), obj("a")], day: [obj("a"), obj("a"), obj("x", "fast")]}
    return 200, json.dumps({"near_earth_objects": found})


def settings(url):
    return FetchSettings(transport=services, url=url, secret_params={"api_key": "made-up-key"}, retries=0, concurrency=2)


def test_fetch_land_load_and_undo(spark):
    wh = warehouse(spark, mode="delta", ledger=EARLIER)
    report = fetch_and_load(wh, ("f", START), ("c", START), dt.date(2024, 1, 4), settings(FEED_URL), settings(BROWSE_URL))
    found = {(r.run_name, r.window_start and r.window_start.day, r.page): (r.http_status, r.n_staged, r.n_rejected) for r in report.collect()}
    assert found == {
        (schemas.DAILY_LOAD, 2, None): (200, 2, 1), (schemas.DAILY_LOAD, 3, None): (200, 2, 1), (schemas.DAILY_LOAD, 4, None): (404, 0, 1),
        (schemas.LEGACY_LOAD, None, 0): (200, 3, 0), (schemas.LEGACY_LOAD, None, 1): (200, 1, 0)}
    assert rows_of_run(wh, "stg_neo_daily", "f").count() == 4 and ledger_row(wh, "f").records_inserted == 4
    assert not any("made-up-key" in str(r) for t in ("feed_responses", "run_ledger") for r in wh.read(t).collect())

    undone = {(r.table_name, r.run_id): (r.n_removed, r.n_keys_lost) for r in roll_back_loads(wh, START).collect()}
    assert undone == {("stg_neo_daily", "f"): (4, 2), ("stg_neo_legacy", "c"): (4, 3)}
    assert ledger_row(wh, "f").run_status == "FAILED" and ledger_row(wh, "p").run_status == "SUCCESS"
    assert wh.read("stg_neo_daily").count() == 0 and roll_back_loads(wh, START).count() == 0


def test_tables_of_another_format(spark):
    wh = Warehouse(spark, "t_orc_tables", file_format="orc")
    wh.replace("numbers", spark.range(3))
    wh.append("numbers", spark.range(3, 5))
    wh.replace("numbers", wh.read("numbers").where("id > 0"))
    assert sorted(r.id for r in wh.read("numbers").collect()) == [1, 2, 3, 4]
    assert wh.read("numbers").inputFiles()[0].endswith(".orc")


def test_one_command_fetches_and_loads(spark, monkeypatch, capsys):
    def answers(url, params, timeout):
        # On executors; a made-up service that only knows a made-up key.
        return services(url, params, timeout) if params["api_key"] == "made-up-key" else (403, "{}")

    monkeypatch.setenv("MADE_UP_KEY", "made-up-key")
    wh = warehouse(spark, mode="DELTA", ledger=EARLIER)
    command = ["fetch-load", "--namespace", wh.namespace, "--api-key-variable", "MADE_UP_KEY", "--today", "2024-01-03"]
    assert main(command, answers) == 0
    assert wh.read("stg_neo_daily").count() == 4 and wh.read("stg_neo_legacy").count() == 4
    assert "made-up-key" not in capsys.readouterr().out
    wh.replace("load_params", wh.read("load_params").where("false"))
    assert main(command, answers) == 1
    assert "FAILED" in capsys.readouterr().out
