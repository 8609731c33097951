"""Control-table logic: execution mode, cursors, request plans, ledger merges.

Control tables (parameters, run ledger) are small: one row per parameter and
one per load per run. Decisions a job must act on (the mode, the start day,
the start page) are read back to the driver as single bounded values; plans
and reports stay DataFrames.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitload.functions import day_windows, tile_windows, truncate_message
from orbitload.schemas import DAILY_LOAD, LEGACY_LOAD, LEDGER_COLUMNS, SUCCESS

MODE_PARAM = "EXECUTION_MODE"
REFRESH_PARAM = "s_full_refresh_date_ts"
# First day of the feed's history, requested by a full load.
HISTORY_START = dt.date(2015, 9, 7)
FULL_WINDOW_DAYS = 7
PAGE_SIZE = 100
MAX_PAGES = 3


class ControlError(ValueError):
    """A control table does not allow the load to go on."""


@dataclass(frozen=True)
class Mode:
    value: str | None
    is_full: bool

    @property
    def is_delta(self) -> bool:
        # Page resume needs exactly DELTA after upper-casing; any other
        # non-FULL text still loads the feed incrementally.
        return self.value is not None and self.value.upper() == "DELTA"


def resolve_mode(params: DataFrame) -> Mode:
    """Read ``EXECUTION_MODE`` (name matched case-sensitively).

    FULL in any letter case, untrimmed, is a full load; any other value,
    NULL included, is incremental. A missing row, or rows with different
    values, is an error.
    """
    values = (
        params.where(F.col("param_name") == MODE_PARAM)
        .select("param_value")
        .distinct()
        .limit(2)
        .collect()
    )
    if not values:
        raise ControlError(f"{MODE_PARAM} not found in the parameter table")
    if len(values) > 1:
        raise ControlError(f"{MODE_PARAM} has conflicting values in the parameter table")
    value = values[0]["param_value"]
    return Mode(value, value is not None and value.upper() == "FULL")


def mode_frame(spark: SparkSession, mode: Mode) -> DataFrame:
    return spark.createDataFrame([(mode.value, mode.is_full)], "param_value string, is_full boolean")


def last_success_end(ledger: DataFrame, run_name: str) -> dt.datetime | None:
    """Largest ``run_end_ts`` of the load's SUCCESS rows (exact text match)."""
    row = (
        ledger.where((F.col("run_name") == run_name) & (F.col("run_status") == SUCCESS))
        .agg(F.max("run_end_ts").alias("last"))
        .first()
    )
    return row["last"] if row else None


def resolve_start(
    mode: Mode,
    ledger: DataFrame,
    lookback_days: int = 0,
    history_start: dt.date = HISTORY_START,
    run_name: str = DAILY_LOAD,
) -> dt.date:
    """First day the next feed load requests.

    Full: ``history_start``. Otherwise the calendar day after the last
    successful load *ended*, minus ``lookback_days``: the cursor is wall-clock
    time, so a run ending after midnight skips the day it began unless a
    lookback is given.
    """
    if mode.is_full:
        return history_start
    last = last_success_end(ledger, run_name)
    if last is None:
        raise ControlError(f"no successful earlier {run_name} run to continue from")
    return last.date() + dt.timedelta(days=1 - lookback_days)


def load_watermarks(ledger: DataFrame) -> DataFrame:
    """Last successful end, successful runs and all runs per load name."""
    success = F.col("run_status") == SUCCESS
    return ledger.groupBy("run_name").agg(
        F.max(F.when(success, F.col("run_end_ts"))).alias("last_success_end"),
        F.countDistinct(F.when(success, F.col("run_id"))).alias("n_success"),
        F.countDistinct("run_id").alias("n_runs"),
    )


def plan_windows(spark: SparkSession, start: dt.date, end: dt.date, is_full: bool,
                 window_days: int = FULL_WINDOW_DAYS) -> DataFrame:
    """Request windows from ``start`` to ``end``: ``window_days``-day tiles in a
    full load, single days otherwise; none when ``start`` is after ``end``."""
    bounds = spark.createDataFrame([(start, end)], "s date, e date")
    tiles = tile_windows(F.col("s"), F.col("e"), window_days) if is_full else day_windows(F.col("s"), F.col("e"))
    return bounds.select(F.explode(tiles).alias("w")).select("w.window_start", "w.window_end")


def plan_ranges(ranges: DataFrame, window_days: int = FULL_WINDOW_DAYS) -> DataFrame:
    """Tile every ``(gap_start, gap_end)`` row into aligned windows, clipped at its end."""
    return ranges.select(
        F.explode(tile_windows(F.col("gap_start"), F.col("gap_end"), window_days)).alias("w")
    ).select("w.window_start", "w.window_end")


def catalogue_total_pages(usable_pages: DataFrame) -> int:
    """``page.total_pages`` of the usable catalogue answer that landed last
    (ties: larger response_id); 0 when there is none."""
    row = usable_pages.agg(F.max(F.struct("landed_at", "response_id", "total_pages")).alias("last")).first()
    return int(row["last"]["total_pages"]) if row and row["last"] is not None else 0


def resume_page(mode: Mode, ledger: DataFrame, staged_catalogue: DataFrame, page_size: int = PAGE_SIZE) -> int:
    """Page an incremental catalogue load resumes at: staged rows // page size
    when the mode is DELTA and an earlier catalogue load succeeded, else 0."""
    if not mode.is_delta:
        return 0
    if last_success_end(ledger, LEGACY_LOAD) is None:
        return 0
    return staged_catalogue.count() // page_size


def plan_pages(spark: SparkSession, start_page: int, total_pages: int, max_pages: int = MAX_PAGES) -> DataFrame:
    """Pages ``start_page .. min(start_page + max_pages - 1, total_pages - 1)``."""
    last = min(start_page + max_pages - 1, total_pages - 1)
    if start_page > last:
        return spark.range(0).select(F.col("id").alias("page"))
    return spark.range(start_page, last + 1).select(F.col("id").alias("page"))


def distinct_closures(closures: DataFrame) -> DataFrame:
    """Closures with identical repeats removed; raises if one run has two."""
    unique = closures.distinct()
    conflict = unique.groupBy("run_id").count().where(F.col("count") > 1).limit(1).collect()
    if conflict:
        raise ControlError(f"run {conflict[0]['run_id']} has conflicting closures")
    return unique


def merge_closures(ledger: DataFrame, closures: DataFrame) -> DataFrame:
    """Update-only merge of final run states into the ledger.

    Matched ledger rows take ``run_status``, ``records_inserted``,
    ``run_end_ts`` and the truncated ``run_message`` of their closure, NULLs
    included (not ``coalesce``). Unmatched closures add nothing; repeated
    ledger rows stay repeated. ``closures`` must be unique per run_id
    (see :func:`distinct_closures`).
    """
    src = closures.select(
        F.col("run_id").alias("_c_run_id"),
        F.col("run_status").alias("_c_status"),
        truncate_message(F.col("run_message")).alias("_c_message"),
        F.col("records_inserted").alias("_c_records"),
        F.col("run_end_ts").alias("_c_end"),
        F.lit(True).alias("_c_matched"),
    )
    joined = ledger.join(src, ledger["run_id"] == src["_c_run_id"], "left")
    matched = F.coalesce(F.col("_c_matched"), F.lit(False))

    def pick(new: str, old: str):
        return F.when(matched, F.col(new)).otherwise(F.col(old)).alias(old)

    return joined.select(
        "run_id",
        "run_name",
        pick("_c_status", "run_status"),
        pick("_c_message", "run_message"),
        pick("_c_records", "records_inserted"),
        "run_start_ts",
        pick("_c_end", "run_end_ts"),
    ).select(*LEDGER_COLUMNS)


def pending_closures(closures: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per closed run id: whether the ledger has it, its ledger status, how many
    different closures it has, and whether merging would change the ledger."""
    variants = closures.distinct().groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.first(F.struct("run_status", "run_message", "records_inserted", "run_end_ts")).alias("c"),
    )
    ledger_rows = ledger.dropDuplicates(["run_id"]).select(
        F.col("run_id").alias("_l_run_id"),
        F.struct("run_status", "run_message", "records_inserted", "run_end_ts").alias("l"),
    )
    joined = variants.join(ledger_rows, variants["run_id"] == ledger_rows["_l_run_id"], "left")
    in_ledger = F.col("_l_run_id").isNotNull()
    differs = (
        ~F.col("c.run_status").eqNullSafe(F.col("l.run_status"))
        | ~F.col("c.records_inserted").eqNullSafe(F.col("l.records_inserted"))
        | ~F.col("c.run_end_ts").eqNullSafe(F.col("l.run_end_ts"))
        | ~truncate_message(F.col("c.run_message")).eqNullSafe(F.col("l.run_message"))
    )
    return joined.select(
        "run_id",
        in_ledger.alias("in_ledger"),
        F.col("l.run_status").alias("ledger_status"),
        "n_variants",
        (in_ledger & (F.col("n_variants") == 1) & differs).alias("would_change"),
    )


def promote_mode(params: DataFrame, both_succeeded: bool) -> DataFrame:
    """Set EXECUTION_MODE to DELTA after a run whose two loads succeeded, if the
    stored value is FULL after upper-casing. Other rows are never touched."""
    if not both_succeeded:
        return params
    hit = (F.col("param_name") == MODE_PARAM) & (F.upper(F.col("param_value")) == "FULL")
    return params.select(
        "param_name",
        F.when(F.coalesce(hit, F.lit(False)), F.lit("DELTA")).otherwise(F.col("param_value")).alias("param_value"),
    )


def refresh_start(params: DataFrame, default: dt.date = HISTORY_START) -> dt.date:
    """Start day of a forced refresh: the date part of ``s_full_refresh_date_ts``
    ('yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd'); ``default`` when missing or bad."""
    value = F.col("param_value")
    parsed = F.coalesce(
        F.to_date(F.try_to_timestamp(value, F.lit("yyyy-MM-dd HH:mm:ss"))),
        F.try_to_date(value, "yyyy-MM-dd"),
    )
    row = params.where(F.col("param_name") == REFRESH_PARAM).select(parsed.alias("d")).limit(1).first()
    return row["d"] if row and row["d"] is not None else default
