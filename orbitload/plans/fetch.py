"""Fetch-and-land jobs: plan requests from the control tables, request them
from the cluster and append the raw answers to the landing tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitload.operators.control import MAX_PAGES, plan_windows, refresh_start, resolve_mode, resolve_start, resume_page
from orbitload.sources.fetch import FetchSettings, fetch_browse_pages, fetch_feed_windows, total_pages_of
from orbitload.sources.tables import Warehouse


def fetch_feed(warehouse: Warehouse, run_id: str, today: dt.date, settings: FetchSettings,
               landing: str = "feed_responses", refresh: bool = False) -> DataFrame:
    """Request every window the next feed load needs and land the answers.

    ``refresh`` requests all windows from the refresh day of the parameter
    table on. Returns the landed rows of this run.
    """
    spark, params = warehouse.spark, warehouse.read("load_params")
    if refresh:
        plan = plan_windows(spark, refresh_start(params), today, True)
    else:
        mode = resolve_mode(params)
        plan = plan_windows(spark, resolve_start(mode, warehouse.read("run_ledger")), today, mode.is_full)
    _land(warehouse, landing, fetch_feed_windows(plan, run_id, settings))
    return warehouse.read(landing).where(F.col("run_id") == run_id)


def _land(warehouse: Warehouse, landing: str, answers: DataFrame) -> None:
    if warehouse.exists(landing):
        warehouse.append(landing, answers)
    else:
        warehouse.create(landing, answers)


def fetch_catalogue(warehouse: Warehouse, run_id: str, settings: FetchSettings, max_pages: int = MAX_PAGES,
                    landing: str = "browse_responses") -> DataFrame:
    """Request the planned catalogue pages and land the answers.

    The first planned page is requested and landed alone; the
    ``page.total_pages`` of that landed answer bounds the rest, which are then
    requested from the cluster. Without a page total only the first page is
    requested.
    """
    spark = warehouse.spark
    mode = resolve_mode(warehouse.read("load_params"))
    first = resume_page(mode, warehouse.read("run_ledger"), warehouse.read("stg_neo_legacy"))
    _land(warehouse, landing, fetch_browse_pages(spark.createDataFrame([(first,)], "page bigint"), run_id, settings))
    mine = warehouse.read(landing).where(F.col("run_id") == run_id)
    total = total_pages_of(mine.where(F.col("page_requested") == first))
    last = first if total is None else min(first + max_pages - 1, total - 1)
    if last > first:
        rest = spark.range(first + 1, last + 1).select(F.col("id").alias("page"))
        _land(warehouse, landing, fetch_browse_pages(rest, run_id, settings))
    return warehouse.read(landing).where(F.col("run_id") == run_id)
