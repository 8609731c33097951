"""The whole scheduled run in one job: request both services, land the answers, load what is new.

Every answer is landed before it is loaded. Bad answers and records are set
aside in the quarantine tables and stop nothing; a load that fails is logged
FAILED and then ends the job with an error.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitload import schemas
from orbitload.operators.control import ControlError, resolve_mode
from orbitload.operators.flatten import browse_records, validate_browse_responses
from orbitload.operators.incremental import anti_join, first_landed_wins, stamp_lineage
from orbitload.plans.feed_load import KEYS, append_counted, new_daily_rows, problems_of
from orbitload.plans.fetch import fetch_catalogue, fetch_feed
from orbitload.plans.nightly import promote
from orbitload.plans.refine import REFINED, refine_feed
from orbitload.plans.runs import in_turn, run_logged, utc_now
from orbitload.sources.fetch import FetchSettings
from orbitload.sources.tables import Warehouse, rows_of_run

BY_WINDOW = ("window_start", "response_id")
BY_PAGE = ("page_requested", "response_id")


def _window_records(warehouse: Warehouse, run_id: str) -> DataFrame:
    return rows_of_run(warehouse, REFINED, run_id).where(F.col("reason").isNull() & F.col("position").isNotNull())


def _load_windows(warehouse: Warehouse, run: tuple[str, dt.datetime], today: dt.date, settings: FetchSettings, refresh: bool) -> int:
    refine_feed(warehouse, fetch_feed(warehouse, run[0], today, settings, refresh=refresh))
    warehouse.append("feed_quarantine", problems_of(rows_of_run(warehouse, REFINED, run[0]), run[0]))
    records = _window_records(warehouse, run[0])
    rows = new_daily_rows(records, warehouse.read("stg_neo_daily"), *run, order=BY_WINDOW)
    return append_counted(warehouse, "stg_neo_daily", rows)


def _load_pages(warehouse: Warehouse, run: tuple[str, dt.datetime], settings: FetchSettings) -> int:
    pages = fetch_catalogue(warehouse, run[0], settings)
    warehouse.ensure("browse_quarantine", schemas.BROWSE_QUARANTINE)
    warehouse.append("browse_quarantine", validate_browse_responses(pages).withColumn("run_id", F.lit(run[0])))
    firsts = first_landed_wins(browse_records(pages), ["id"], BY_PAGE)
    fresh = anti_join(firsts, warehouse.read("stg_neo_legacy"), ["id"]).select(*schemas.CATALOG_COLUMNS)
    return append_counted(warehouse, "stg_neo_legacy", stamp_lineage(fresh, run[0], schemas.LEGACY_LOAD, run[1]))


def _per_request(answers: DataFrame, records: DataFrame, staged: DataFrame, problems: DataFrame, keys: list[str], order) -> DataFrame:
    """``answers`` with the rows each added to staging and the problems found in it."""
    # A staged key came from the first answer that holds it.
    origin = records.groupBy(*(F.col(k).alias(f"of_{k}") for k in keys)).agg(F.min(F.struct(*order))["response_id"].alias("response_id"))
    counts = staged.groupBy(*keys).count()
    same = [counts[k].eqNullSafe(origin[f"of_{k}"]) for k in keys]
    added = counts.join(origin, same).groupBy("response_id").agg(F.sum("count").alias("n_staged"))
    rejected = problems.groupBy("response_id").agg(F.count("*").alias("n_rejected"))
    return answers.join(added, "response_id", "left").join(rejected, "response_id", "left").drop("response_id").fillna(
        0, ["n_staged", "n_rejected"])


def request_report(warehouse: Warehouse, feed_run_id: str, catalogue_run_id: str) -> DataFrame:
    """One row per request of the two loads: status, rows staged and problems found."""
    windows = _per_request(
        rows_of_run(warehouse, "feed_responses", feed_run_id).select(
            "response_id", F.lit(schemas.DAILY_LOAD).alias("run_name"), "window_start", F.lit(None).cast("bigint").alias("page"), "http_status"),
        _window_records(warehouse, feed_run_id), rows_of_run(warehouse, "stg_neo_daily", feed_run_id),
        rows_of_run(warehouse, "feed_quarantine", feed_run_id), KEYS, BY_WINDOW)
    landed = rows_of_run(warehouse, "browse_responses", catalogue_run_id)
    pages = _per_request(
        landed.select("response_id", F.lit(schemas.LEGACY_LOAD).alias("run_name"), F.lit(None).cast("date").alias("window_start"),
                      F.col("page_requested").alias("page"), "http_status"),
        browse_records(landed), rows_of_run(warehouse, "stg_neo_legacy", catalogue_run_id),
        rows_of_run(warehouse, "browse_quarantine", catalogue_run_id), ["id"], BY_PAGE)
    return windows.unionByName(pages)


def fetch_and_load(
    warehouse: Warehouse,
    feed_run: tuple[str, dt.datetime],
    catalogue_run: tuple[str, dt.datetime],
    today: dt.date,
    feed: FetchSettings,
    catalogue: FetchSettings,
    refresh: bool = False,
    clock: Callable[[], dt.datetime] = utc_now,
) -> DataFrame:
    """Fetch and load the feed, then the catalogue, then switch a FULL mode to DELTA.

    ``refresh`` requests every window from the refresh day of the parameter
    table on. Returns :func:`request_report`; raises :class:`~orbitload.plans.runs.LoadFailed` after
    logging when a load failed.
    """
    try:
        was_full = resolve_mode(warehouse.read("load_params")).is_full
    except ControlError:
        was_full = False  # the feed load logs this failure itself
    loads = [
        (feed_run, schemas.DAILY_LOAD, schemas.DAILY_SUCCESS_MESSAGE, lambda: _load_windows(warehouse, feed_run, today, feed, refresh)),
        (catalogue_run, schemas.LEGACY_LOAD, schemas.LEGACY_SUCCESS_MESSAGE, lambda: _load_pages(warehouse, catalogue_run, catalogue)),
    ]
    in_turn(*(partial(run_logged, warehouse, run_id, name, start, message, load, clock) for (run_id, start), name, message, load in loads))
    promote(warehouse, was_full)
    return request_report(warehouse, feed_run[0], catalogue_run[0])
