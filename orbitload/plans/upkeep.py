"""Jobs that keep the landing and warehouse tables small and up to date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitload.functions.time import ntz
from orbitload.operators.incremental import anti_join
from orbitload.operators.landing import answer_uses
from orbitload.operators.warehouse import changed_rows, close_approach_fact, daily_summary, warehouse_body_dim
from orbitload.session import checkpoint_root
from orbitload.sources.tables import Warehouse


def archive_feed_landing(warehouse: Warehouse, landing: str = "feed_responses", archive: str = "feed_responses_archive") -> DataFrame:
    """Move landed feed answers without any use (see :func:`answer_uses`) to an archive table.

    Afterwards the landing table holds each needed answer once, and the
    archive each other one. The archive is complete before the landing table
    is replaced, and answers already there are not added again, so a job that
    dies can be repeated. Returns the uses of every answer.
    """
    landed = warehouse.read(landing)
    checkpoint_root(warehouse.spark)
    uses = answer_uses(landed).checkpoint()
    warehouse.ensure(archive, landed.schema)

    def answers(archived: bool) -> DataFrame:
        chosen = uses.where(F.col("archived") == archived).select("response_id")
        return landed.dropDuplicates(["response_id"]).join(chosen, "response_id", "left_semi")

    warehouse.append(archive, anti_join(answers(True), warehouse.read(archive), ["response_id"]))
    warehouse.replace(landing, answers(False))
    return uses


def refresh_warehouse(warehouse: Warehouse, daily: DataFrame, legacy: DataFrame, since: dt.datetime) -> DataFrame:
    """Bring the tables of :func:`~orbitload.plans.nightly.build_warehouse` up to date with rows staged at ``since`` or later.

    Only keys that those rows touch are worked out anew. The row staged first
    stands for an approach, so the large fact table is only appended to; the
    body dimension and the daily summary, with a row for each body and day,
    are replaced. Returns the warehouse rows added or changed. They are also
    appended to ``warehouse_changes``, before each table changes: a job that
    dies can be repeated, and then may list a change twice but misses none.
    """
    checkpoint_root(warehouse.spark)
    created = F.col("run_created_d") >= ntz(since)
    new_daily, new_legacy = daily.where(created), legacy.where(created)

    def changes_of(table: str, rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
        changed = changed_rows(rows, warehouse.read(table), keys).checkpoint()
        log = changed.select(F.lit(table).alias("table_name"), *[(F.col(k) if k in keys else F.lit(None)).cast(t).alias(k)
                                                                for k, t in (("id", "string"), ("date", "date"))], "change")
        warehouse.ensure("warehouse_changes", log.schema)
        warehouse.append("warehouse_changes", log)
        return changed.drop("change"), log

    def touched(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
        return rows.join(keys.select(F.col(key).alias("touched")), F.col(key).eqNullSafe(F.col("touched")), "left_semi")

    def put(table: str, rows: DataFrame, key: str) -> None:
        if not rows.isEmpty():
            warehouse.replace(table, anti_join(warehouse.read(table), rows, [key]).unionByName(rows))

    facts = anti_join(close_approach_fact(new_daily), warehouse.read("fact_close_approach"), ["id", "date"])
    added, fact_log = changes_of("fact_close_approach", facts, ["id", "date"])
    warehouse.append("fact_close_approach", added)

    days, day_log = changes_of("daily_summary", daily_summary(touched(warehouse.read("fact_close_approach"), new_daily, "date")), ["date"])
    put("daily_summary", days, "date")

    ids = new_daily.select("id").unionByName(new_legacy.select("id"))
    bodies, body_log = changes_of("dim_body", warehouse_body_dim(touched(daily, ids, "id"), touched(legacy, ids, "id")), ["id"])
    put("dim_body", bodies, "id")
    return fact_log.unionByName(day_log).unionByName(body_log)
