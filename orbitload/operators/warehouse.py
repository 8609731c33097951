"""Warehouse tables derived from staging with SQL and DataFrame operators.

Staging is append-only and keyed loosely; the warehouse gets one row per key.
"Latest row per body" is chosen with grouped aggregates instead of a window
over each body, so a body holding a large share of all rows is still reduced
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitload.operators.audit import compact_stg_daily
from orbitload.operators.flatten import feed_records
from orbitload.schemas import DAILY_COLUMNS

BODY_ATTRIBUTES = ["name", "est_diameter_min", "est_diameter_max", "is_potentially_hazardous"]


def _latest_rows(frame: DataFrame, order_desc: list[str], payload: list[str]) -> DataFrame:
    """Per non-NULL id: ``payload`` of the row largest by ``order_desc`` (NULLs
    lowest), ties by the smallest payload, and ``n_rows``.

    Rows are first reduced to one for each id and order, then to one for each
    id, so the table is read once and a busy id is spread over tasks.
    """
    versions = frame.where(F.col("id").isNotNull()).groupBy("id", *order_desc).agg(
        F.min(F.struct(*payload)).alias("_p"), F.count(F.lit(1)).alias("_n"))
    return versions.groupBy("id").agg(
        F.max_by("_p", F.struct(*order_desc)).alias("_p"), F.sum("_n").alias("n_rows")
    ).select("id", *[F.col(f"_p.{c}").alias(c) for c in payload], "n_rows")


def warehouse_body_dim(daily: DataFrame, legacy: DataFrame) -> DataFrame:
    """One current row per body from its latest daily and catalogue rows."""
    attributes = BODY_ATTRIBUTES
    latest_daily = _latest_rows(daily, ["date", "run_created_d", "run_id"], attributes).withColumnRenamed("n_rows", "n_daily_rows")
    latest_cat = _latest_rows(
        legacy, ["run_created_d", "run_id"], attributes + ["absolute_magnitude_h", "n_close_approaches"]
    ).select(F.col("id").alias("_k_id"), *[F.col(c).alias("_k_" + c) for c in attributes + ["absolute_magnitude_h", "n_close_approaches"]])
    joined = latest_daily.join(latest_cat, latest_daily["id"] == latest_cat["_k_id"], "full_outer")
    has_daily = F.col("id").isNotNull()

    def pick(c):
        return F.when(has_daily, F.col(c)).otherwise(F.col("_k_" + c)).alias(c)

    return joined.select(
        F.coalesce("id", "_k_id").alias("id"),
        *[pick(c) for c in attributes],
        F.col("_k_absolute_magnitude_h").alias("absolute_magnitude_h"),
        F.col("_k_n_close_approaches").alias("n_close_approaches"),
        F.coalesce(F.col("n_daily_rows"), F.lit(0)).cast("bigint").alias("n_daily_rows"),
    )


# Fact table of close approaches: one row per (id, date) of compacted
# staging, with calendar attributes and the run that first staged it.
FACT_CLOSE_APPROACH_SQL = """
SELECT id,
       date,
       CAST(year(date) AS INT) AS year,
       trunc(date, 'MM') AS month,
       close_approach_date,
       orbiting_body,
       velocity_kph,
       miss_distance_km,
       miss_distance_km / 384400.0 AS miss_distance_lunar,
       is_potentially_hazardous,
       run_id AS source_run_id,
       run_created_d AS staged_at
FROM {compacted}
WHERE id IS NOT NULL
"""

# Daily summary for dashboards, from the fact table.
DAILY_SUMMARY_SQL = """
SELECT date,
       count(*) AS n_approaches,
       count(DISTINCT CASE WHEN is_potentially_hazardous THEN id END) AS n_hazardous,
       min(miss_distance_km) AS closest_km,
       max(velocity_kph) AS fastest_kph
FROM {fact}
GROUP BY date
"""


def close_approach_fact(daily: DataFrame) -> DataFrame:
    """One row for each body and day of daily staging."""
    return daily.sparkSession.sql(FACT_CLOSE_APPROACH_SQL, compacted=compact_stg_daily(daily))


def daily_summary(fact: DataFrame) -> DataFrame:
    """Approaches, hazardous bodies, closest and fastest approach of each day."""
    return fact.sparkSession.sql(DAILY_SUMMARY_SQL, fact=fact)


def body_history(daily: DataFrame) -> DataFrame:
    """Versions of each body's attributes with the time each was valid, numbered in time order.

    A load's view of a body is that of its row for the latest day (then the
    largest run id, then the smallest attributes, NULLs last). Loads in a row
    that agree are one version. Rows are reduced to one for each body and load
    before they are put in order, so a body in very many rows costs no more
    than its loads.
    """
    last_null = [c for name in BODY_ATTRIBUTES for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    candidates = daily.where(F.col("id").isNotNull()).groupBy("id", "run_created_d", "date", "run_id").agg(F.min(F.struct(*last_null)).alias("seen"))
    states = candidates.groupBy("id", "run_created_d").agg(F.max_by("seen", F.struct("date", "run_id")).alias("seen"))
    in_time = Window.partitionBy("id").orderBy("run_created_d")
    before, first = F.lag("seen").over(in_time), F.row_number().over(in_time) == 1
    changes = states.withColumn("begins", first | ~F.col("seen").eqNullSafe(before)).where("begins")
    return changes.select(
        "id", F.row_number().over(in_time).cast("long").alias("version"), *[F.col(f"seen.{c}").alias(c) for c in BODY_ATTRIBUTES],
        F.col("run_created_d").alias("valid_from"), F.lead("run_created_d").over(in_time).alias("valid_to"))


def current_approaches(daily: DataFrame, feed_responses: DataFrame) -> DataFrame:
    """One row for each staged key with the values of the newest answer that landed after it was staged, if any.

    The answer that landed last of all either landed after a row was staged or
    none did, so one answer is chosen for each key and joined once.
    ``response_id`` names the answer; it is NULL where the staged values stand.
    """
    values = [c for c in DAILY_COLUMNS if c not in ("id", "date")]
    newest = feed_records(feed_responses).groupBy(F.col("id").alias("new_id"), F.col("date").alias("new_date")).agg(
        F.max_by(F.struct("landed_at", "response_id", *values), F.struct("landed_at", "response_id", -F.col("position"))).alias("new"))
    staged = compact_stg_daily(daily)
    joined = staged.join(newest, (F.col("id") == F.col("new_id")) & (F.col("date") == F.col("new_date"))
                         & (F.col("new.landed_at") > F.col("run_created_d")), "left")
    revised = F.col("new.response_id").isNotNull()
    return joined.select("id", "date", *[F.when(revised, F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in values],
                         F.col("new.response_id").alias("response_id"))


def changed_rows(new: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` that ``stored`` lacks or holds with other values, with ``change`` ('insert' or 'update').

    Both hold one row for each key. NULL equals NULL, in keys too.
    """
    old = stored.select(*[F.col(k).alias(f"_old_{k}") for k in keys], F.struct(*new.columns).alias("_old"))
    same_key = [F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in keys]
    joined = new.join(old, same_key, "left").where(~F.struct(*new.columns).eqNullSafe(F.col("_old")))
    return joined.select(*new.columns, F.when(F.col("_old").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change"))
