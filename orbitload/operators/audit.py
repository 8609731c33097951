"""Audits of the run ledger and the staging tables.

The ledger holds one row per load per run; identical repeats are copies, so
per-run counts use distinct run ids. Staging aggregates group by the logical
key; Spark's partial aggregation collapses a hot key to one row per map
partition before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitload.functions.time import hours_between, ntz, seconds_between
from orbitload.schemas import DAILY_LOAD, FAILED, IN_PROGRESS, LEGACY_LOAD, STG_NEO_DAILY

WHITESPACE_EDGES = r"^\s+|\s+$"


def run_reconciliation(ledger: DataFrame, daily: DataFrame, legacy: DataFrame) -> DataFrame:
    """Logged ``records_inserted`` next to the rows each run left in staging."""
    logged = (
        ledger.where(F.col("run_name").isin(DAILY_LOAD, LEGACY_LOAD))
        .select("run_id", "run_name", "run_status", F.col("records_inserted").alias("ledger_records"))
        .dropDuplicates(["run_id"])
    )
    staged = (
        daily.select("run_id", "run_name")
        .unionByName(legacy.select("run_id", "run_name"))
        .groupBy(F.col("run_id").alias("_s_run_id"))
        .agg(F.count(F.lit(1)).alias("_staged"), F.min("run_name").alias("_s_name"))
    )
    joined = logged.join(staged, logged["run_id"] == staged["_s_run_id"], "full_outer")
    in_ledger = F.col("run_id").isNotNull()
    staged_rows = F.coalesce(F.col("_staged"), F.lit(0)).cast("bigint")
    return joined.select(
        F.coalesce(F.col("run_id"), F.col("_s_run_id")).alias("run_id"),
        F.when(in_ledger, F.col("run_name")).otherwise(F.col("_s_name")).alias("run_name"),
        "run_status",
        "ledger_records",
        staged_rows.alias("staged_rows"),
        (staged_rows - F.col("ledger_records")).alias("diff"),
    )


def duplicate_staged_keys(daily: DataFrame) -> DataFrame:
    """Daily staging keys holding more than one row.

    Rows are first counted for each run; all are identical if the smallest and
    the largest are.
    """
    row = F.struct(*STG_NEO_DAILY.names)
    by_run = daily.groupBy("id", "date", "run_id").agg(F.count(F.lit(1)).alias("n"), F.min(row).alias("low"), F.max(row).alias("high"))
    return (
        by_run.groupBy("id", "date")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("run_id").alias("n_runs"),
            F.min("low").eqNullSafe(F.max("high")).alias("identical"),
        )
        .where(F.col("n_rows") > 1)
    )


def compact_stg_daily(daily: DataFrame) -> DataFrame:
    """One row per ``(id, date)``: the row staged first.

    Order: earliest ``run_created_d``, then smallest ``run_id``, then the
    remaining columns in table order with NULLs last. Done as a grouped
    ``min`` over a struct (NULLs placed last by a leading ``isnull`` flag per
    column), which aggregates partially before the shuffle.
    """
    names = [f.name for f in STG_NEO_DAILY.fields]
    order = ["run_created_d", "run_id"] + [n for n in names if n not in ("run_created_d", "run_id")]
    parts = []
    for n in order:
        parts += [F.col(n).isNull().alias(f"_null_{n}"), F.col(n).alias(n)]
    picked = daily.groupBy(F.col("id").alias("_k_id"), F.col("date").alias("_k_date")).agg(
        F.min(F.struct(*parts)).alias("_row")
    )
    return picked.select(*[F.col(f"_row.{n}").alias(n) for n in names])


def attribute_drift(daily: DataFrame) -> DataFrame:
    """Bodies staged under more than one name, names sorted by code point."""
    return (
        daily.where(F.col("id").isNotNull() & F.col("name").isNotNull())
        .groupBy("id")
        .agg(F.countDistinct("name").alias("n_names"), F.sort_array(F.collect_set("name")).alias("names"))
        .where(F.col("n_names") > 1)
    )


def lineage_orphans(daily: DataFrame, legacy: DataFrame, ledger: DataFrame) -> DataFrame:
    """Staged rows whose run id has no ledger row, per table and run."""
    known = ledger.select(F.col("run_id").alias("_l_run_id"))
    staged = daily.select(F.lit("stg_neo_daily").alias("table_name"), "run_id", "run_created_d").unionByName(
        legacy.select(F.lit("stg_neo_legacy").alias("table_name"), "run_id", "run_created_d")
    )
    per_run = staged.groupBy("table_name", "run_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("run_created_d").alias("first_created")
    )
    return per_run.join(known, per_run["run_id"] == known["_l_run_id"], "left_anti")


def stuck_runs(ledger: DataFrame, now: dt.datetime, age_hours: float = 12) -> DataFrame:
    """Runs still IN PROGRESS more than ``age_hours`` after they started."""
    cutoff = now - dt.timedelta(hours=age_hours)
    return (
        ledger.where((F.col("run_status") == IN_PROGRESS) & (F.col("run_start_ts") < ntz(cutoff)))
        .select("run_id", "run_name", "run_start_ts")
        .dropDuplicates(["run_id"])
        .withColumn("age_hours", hours_between(F.col("run_start_ts"), ntz(now)))
    )


def error_class(message):
    """Error class of a ledger message: text before the first ':', trimmed of
    white space; the whole trimmed message without ':'; NULL stays NULL."""
    return F.regexp_replace(F.substring_index(message, ":", 1), WHITESPACE_EDGES, "")


def failed_run_causes(ledger: DataFrame) -> DataFrame:
    """Failed runs per load name and error class."""
    return (
        ledger.where(F.col("run_status") == FAILED)
        .withColumn("error_class", error_class(F.col("run_message")))
        .groupBy("run_name", "error_class")
        .agg(F.countDistinct("run_id").alias("n_runs"), F.max("run_end_ts").alias("last_end"))
    )


def run_history_summary(ledger: DataFrame) -> DataFrame:
    """Runs, records and start span per load name and status.

    Copies of a ledger row share their run id, so they are removed by run id
    before summing records.
    """
    return (
        ledger.dropDuplicates(["run_id", "run_name", "run_status", "records_inserted", "run_start_ts"])
        .groupBy("run_name", "run_status")
        .agg(
            F.countDistinct("run_id").alias("n_runs"),
            F.sum("records_inserted").alias("total_records"),
            F.min("run_start_ts").alias("first_start"),
            F.max("run_start_ts").alias("last_start"),
        )
    )


def run_duration_stats(ledger: DataFrame) -> DataFrame:
    """Count, mean, lower median and longest duration of finished runs.

    The lower median is ``percentile_disc(0.5)``: the smallest duration with
    at least half of the durations at or below it.
    """
    finished = ledger.where(F.col("run_start_ts").isNotNull() & F.col("run_end_ts").isNotNull()).distinct()
    seconds = seconds_between(F.col("run_start_ts"), F.col("run_end_ts"))
    return (
        finished.withColumn("_d", seconds)
        .groupBy("run_name")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.avg("_d").alias("mean_seconds"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _d)").alias("median_seconds"),
            F.max("_d").alias("max_seconds"),
        )
    )


__all__ = [
    "attribute_drift",
    "compact_stg_daily",
    "duplicate_staged_keys",
    "error_class",
    "failed_run_causes",
    "lineage_orphans",
    "run_duration_stats",
    "run_history_summary",
    "run_reconciliation",
    "stuck_runs",
]
