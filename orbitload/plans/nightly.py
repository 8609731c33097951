"""The scheduled entry point and the control-table maintenance jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitload import schemas
from orbitload.functions.time import ntz
from orbitload.operators.audit import compact_stg_daily
from orbitload.operators.control import ControlError, distinct_closures, promote_mode, resolve_mode
from orbitload.operators.incremental import staged_indicator
from orbitload.operators.warehouse import body_history, close_approach_fact, current_approaches, daily_summary, warehouse_body_dim
from orbitload.plans.catalog_load import load_catalog
from orbitload.plans.feed_load import load_feed
from orbitload.plans.runs import RunResult, in_turn, utc_now
from orbitload.session import checkpoint_root
from orbitload.sources.jdbc import JdbcStore
from orbitload.sources.tables import TableStore, Warehouse


def nightly_load(
    store: TableStore,
    feed_responses: DataFrame,
    browse_responses: DataFrame,
    feed_run: tuple[str, dt.datetime],
    catalogue_run: tuple[str, dt.datetime],
    today: dt.date,
    clock: Callable[[], dt.datetime] = utc_now,
    refined: DataFrame | None = None,
    refined_catalogue: tuple[DataFrame, DataFrame] | None = None,
    refresh: bool = False,
    on_problem: str = "stop",
) -> list[RunResult]:
    """Feed load, then (only if it succeeded) catalogue load, then promotion of
    a FULL mode to DELTA when both succeeded. Each load is logged in the ledger.
    ``refined`` and ``refined_catalogue`` let the loads read answers parsed
    earlier (see :mod:`orbitload.plans.refine`) instead of raw answers.
    ``refresh`` loads every window from the refresh day of the parameter table on.
    ``on_problem="quarantine"`` sets bad answers and records aside, and loads every landed catalogue page.

    The mode is switched together with the catalogue run's success: in one transaction in a database. Raises :class:`~orbitload.plans.runs.LoadFailed` after logging when a load failed; its
    ``results`` lists the loads that ran.
    """
    try:
        was_full = resolve_mode(store.read("load_params")).is_full
    except ControlError:
        was_full = False  # the feed load logs this failure itself
    promoted = (lambda: promote_mode(store.read("load_params"), True)) if was_full else None
    return in_turn(
        lambda: load_feed(store, feed_responses, *feed_run, today, on_problem=on_problem, clock=clock, refined=refined, refresh=refresh),
        lambda: load_catalog(store, browse_responses, *catalogue_run, clock=clock, refined=refined_catalogue, on_problem=on_problem,
                             new_params=promoted))


def close_runs(warehouse: Warehouse, closures: DataFrame) -> DataFrame:
    """Merge final run states into the stored ledger and return it.

    Fails, changing nothing, when one run has two different closures.
    """
    warehouse.close_runs(distinct_closures(closures))
    return warehouse.read("run_ledger")


def promote(store: TableStore, both_succeeded: bool) -> DataFrame:
    """Store the parameter table with a FULL mode switched to DELTA."""
    store.set_params(promote_mode(store.read("load_params"), both_succeeded))
    return store.read("load_params")


def compact_staging(warehouse: Warehouse, table: str = "stg_neo_daily") -> DataFrame:
    """Replace daily staging with one row per key, swapped in once complete."""
    warehouse.replace(table, compact_stg_daily(warehouse.read(table)))
    return warehouse.read(table)


def ensure_tables(warehouse: Warehouse) -> DataFrame:
    """Create the namespace and any missing managed table; report what was made."""
    return warehouse.ensure_all(schemas.TABLES)


def build_warehouse(warehouse: Warehouse, daily: DataFrame, legacy: DataFrame) -> DataFrame:
    """Replace the warehouse tables by what staging holds now; returns the close-approach fact.

    The daily summary is made from the stored fact, so staging is compacted once.
    """
    warehouse.replace("fact_close_approach", close_approach_fact(daily))
    fact = warehouse.read("fact_close_approach")
    warehouse.replace("dim_body", warehouse_body_dim(daily, legacy))
    warehouse.replace("daily_summary", daily_summary(fact))
    return fact


def apply_revisions(warehouse: Warehouse, daily: DataFrame, feed_responses: DataFrame) -> DataFrame:
    """Replace ``current_approach`` by staged approaches as the feed reported them last; staging stays as it is."""
    warehouse.replace("current_approach", current_approaches(daily, feed_responses))
    return warehouse.read("current_approach")


def keep_body_history(warehouse: Warehouse, daily: DataFrame) -> DataFrame:
    """Replace ``body_history`` by every version of each body that staging tells of."""
    warehouse.replace("body_history", body_history(daily))
    return warehouse.read("body_history")


def sync_staging(database: JdbcStore, tables: dict[str, DataFrame]) -> None:
    """Append to the database every staged row that it lacks, to all tables together or to none.

    Each database table then holds every row as often as its staging table.
    """
    database.append_all({name: staged.exceptAll(database.read(name)) for name, staged in tables.items()})


def roll_back_loads(warehouse: Warehouse, since: dt.datetime) -> DataFrame:
    """Undo every load started at ``since`` or later, so that its data can be fetched and staged again.

    Successful runs since then become FAILED, so the next load starts after
    the last success that remains. Returns, per staging table and run, the
    rows removed and the keys that no remaining row holds.
    """
    ledger = warehouse.read("run_ledger")
    undone = (F.col("run_start_ts") >= ntz(since)) & (F.col("run_status") == schemas.SUCCESS)
    warehouse.close_runs(ledger.where(undone).dropDuplicates(["run_id"]).withColumn("run_status", F.lit(schemas.FAILED)))
    reports = []
    for table, keys in (("stg_neo_daily", ["id", "date"]), ("stg_neo_legacy", ["id"])):
        rows, late = warehouse.read(table), F.coalesce(F.col("run_created_d") >= ntz(since), F.lit(False))
        kept, removed = rows.where(~late), rows.where(late).groupBy("run_id", *keys).agg(F.count("*").alias("n"))
        report = staged_indicator(removed, kept, keys).groupBy(F.lit(table).alias("table_name"), "run_id").agg(
            F.sum("n").alias("n_removed"), F.count_if(F.col("staged") == "left_only").alias("n_keys_lost"))
        # Written before the rows it counts are gone.
        checkpoint_root(warehouse.spark)
        reports.append(report.checkpoint())
        warehouse.replace(table, kept)
    return reports[0].unionByName(reports[1])
