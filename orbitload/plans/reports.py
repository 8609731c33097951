"""Report jobs over a folder of landed, staging and control tables.

Each job takes ``(spark, data_dir)`` plus its parameters and returns a lazy
DataFrame; nothing is collected. Defaults of the date and threshold
parameters are the operating defaults of the nightly load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orbitload.operators import audit, control, fields, flatten, incremental, landing, reports, warehouse
from orbitload.plans.feed_load import rebuild_staging_from_landing as _rebuild
from orbitload.plans.folder import TableFolder
from orbitload.sources import landed

TODAY = dt.date(2026, 6, 30)
HISTORY_START = control.HISTORY_START
NOW = dt.datetime(2026, 7, 1)


def _t(spark, data_dir) -> TableFolder:
    return TableFolder(spark, data_dir)


# Parsing and validation of landed answers

def flatten_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.flatten_feed(_t(spark, data_dir).feed_responses)


def flatten_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.flatten_browse(_t(spark, data_dir).browse_responses)


def validate_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.validate_feed_responses(_t(spark, data_dir).feed_responses)


def validate_browse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.validate_browse_responses(_t(spark, data_dir).browse_responses)


def explode_day_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.explode_day_map(_t(spark, data_dir).feed_responses)


def page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.page_metadata(_t(spark, data_dir).browse_responses)


def landed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return fields.landed_field_drift(t.feed_responses, t.browse_responses)


def source_date_range(spark: SparkSession, data_dir: str, first_day: dt.date = dt.date(2025, 6, 25),
                      last_day: dt.date = TODAY) -> DataFrame:
    return landed.source_date_range(_t(spark, data_dir).feed_responses, first_day, last_day)


def source_paged(spark: SparkSession, data_dir: str, first_page: int = 0, n_pages: int = 3) -> DataFrame:
    return landed.source_paged(_t(spark, data_dir).browse_responses, first_page, n_pages)


# Incremental operators

def anti_join_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return incremental.anti_join_composite(flatten.flatten_feed(t.feed_responses), t.stg_neo_daily)


def anti_join_single(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return incremental.anti_join_single(flatten.flatten_browse(t.browse_responses), t.stg_neo_legacy)


def left_join_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    tagged = incremental.staged_indicator(flatten.flatten_feed(t.feed_responses), t.stg_neo_daily, ["id", "date"])
    return tagged.select("response_id", "id", "date", "staged")


def first_batch_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    from orbitload.schemas import CATALOG_COLUMNS

    records = flatten.browse_records(_t(spark, data_dir).browse_responses)
    return incremental.first_page_wins(records).select("response_id", "page", *CATALOG_COLUMNS)


def rebuild_staging_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rebuild(_t(spark, data_dir).feed_responses)


# Control tables

def resolve_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return control.mode_frame(spark, control.resolve_mode(_t(spark, data_dir).load_params))


def resolve_start(spark: SparkSession, data_dir: str, lookback_days: int = 0) -> DataFrame:
    t = _t(spark, data_dir)
    mode = control.resolve_mode(t.load_params)
    start = control.resolve_start(mode, t.run_ledger, lookback_days)
    return spark.createDataFrame([(mode.is_full, start)], "is_full boolean, start_date date")


def load_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return control.load_watermarks(_t(spark, data_dir).run_ledger)


def plan_feed_windows(spark: SparkSession, data_dir: str, today: dt.date = TODAY) -> DataFrame:
    t = _t(spark, data_dir)
    mode = control.resolve_mode(t.load_params)
    start = control.resolve_start(mode, t.run_ledger)
    return control.plan_windows(spark, start, today, mode.is_full)


def resume_page(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    page = control.resume_page(control.resolve_mode(t.load_params), t.run_ledger, t.stg_neo_legacy)
    return spark.createDataFrame([(page,)], "start_page bigint")


def plan_pages(spark: SparkSession, data_dir: str, start_page: int | None = None,
               max_pages: int = control.MAX_PAGES) -> DataFrame:
    t = _t(spark, data_dir)
    if start_page is None:
        start_page = control.resume_page(control.resolve_mode(t.load_params), t.run_ledger, t.stg_neo_legacy)
    total = control.catalogue_total_pages(flatten.usable_browse_pages(t.browse_responses))
    return control.plan_pages(spark, start_page, total, max_pages)


def pending_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return control.pending_closures(t.run_closures, t.run_ledger)


# Ledger and staging audits

def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return audit.run_reconciliation(t.run_ledger, t.stg_neo_daily, t.stg_neo_legacy)


def duplicate_staged_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_staged_keys(_t(spark, data_dir).stg_neo_daily)


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.attribute_drift(_t(spark, data_dir).stg_neo_daily)


def lineage_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return audit.lineage_orphans(t.stg_neo_daily, t.stg_neo_legacy, t.run_ledger)


def stuck_runs(spark: SparkSession, data_dir: str, now: dt.datetime = NOW, age_hours: float = 12) -> DataFrame:
    return audit.stuck_runs(_t(spark, data_dir).run_ledger, now, age_hours)


def failed_run_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.failed_run_causes(_t(spark, data_dir).run_ledger)


def run_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.run_history_summary(_t(spark, data_dir).run_ledger)


def run_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.run_duration_stats(_t(spark, data_dir).run_ledger)


# Landing monitors

def feed_coverage_gaps(spark: SparkSession, data_dir: str, first_day: dt.date = HISTORY_START,
                       last_day: dt.date = TODAY) -> DataFrame:
    return landing.feed_coverage_gaps(spark, _t(spark, data_dir).feed_responses, first_day, last_day)


def plan_gap_windows(spark: SparkSession, data_dir: str, first_day: dt.date = HISTORY_START,
                     last_day: dt.date = TODAY) -> DataFrame:
    return landing.plan_gap_windows(spark, _t(spark, data_dir).feed_responses, first_day, last_day)


def feed_window_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.feed_window_inventory(_t(spark, data_dir).feed_responses)


def redundant_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.redundant_fetches(_t(spark, data_dir).feed_responses)


def late_landings(spark: SparkSession, data_dir: str, threshold: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    t = _t(spark, data_dir)
    return landing.late_landings(t.feed_responses, t.browse_responses, threshold)


def response_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return landing.response_status_daily(t.feed_responses, t.browse_responses)


def feed_answer_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.feed_answer_index(_t(spark, data_dir).feed_responses)


def feed_element_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.feed_element_quality_daily(_t(spark, data_dir).feed_responses)


def element_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.element_count_check(_t(spark, data_dir).feed_responses)


def catalog_page_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.catalog_page_overlap(_t(spark, data_dir).browse_responses)


def catalog_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.catalog_page_gaps(spark, _t(spark, data_dir).browse_responses)


# Staging analytics

def approx_distinct_bodies_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_bodies_monthly(_t(spark, data_dir).stg_neo_daily)


def approx_velocity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_velocity_quantiles(_t(spark, data_dir).stg_neo_daily)


def hazard_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hazard_watchlist(_t(spark, data_dir).stg_neo_daily)


def daily_hazard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_hazard_summary(_t(spark, data_dir).stg_neo_daily)


def monthly_approach_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_approach_stats(_t(spark, data_dir).stg_neo_daily)


def closest_approaches_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return reports.closest_approaches_top_k(_t(spark, data_dir).stg_neo_daily, k)


def fastest_per_year_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.fastest_per_year_top_k(_t(spark, data_dir).stg_neo_daily, k)


def body_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.body_first_last_seen(_t(spark, data_dir).stg_neo_daily)


def new_bodies_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.new_bodies_per_run(_t(spark, data_dir).stg_neo_daily)


def staging_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.staging_freshness(_t(spark, data_dir).stg_neo_daily)


def catalog_feed_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return reports.catalog_feed_orphans(t.stg_neo_daily, t.stg_neo_legacy)


def revised_records(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return reports.revised_records(flatten.flatten_feed(t.feed_responses), t.stg_neo_daily)


def catalog_approach_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.catalog_approach_history(_t(spark, data_dir).browse_responses)


def approach_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return reports.approach_reconciliation(t.stg_neo_daily, t.browse_responses)


def upcoming_close_approaches(spark: SparkSession, data_dir: str, from_day: dt.date = dt.date(2026, 7, 1),
                              limit_km: float = 7479894) -> DataFrame:
    history = reports.catalog_approach_history(_t(spark, data_dir).browse_responses)
    return reports.upcoming_close_approaches(history, from_day, limit_km)


def warehouse_body_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return warehouse.warehouse_body_dim(t.stg_neo_daily, t.stg_neo_legacy)


def compact_stg_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.compact_stg_daily(_t(spark, data_dir).stg_neo_daily)
