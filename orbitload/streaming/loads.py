"""Feed and catalogue loads over the landing tables as streams.

Each micro-batch runs the batch load logic (parse, first answer per key wins,
null-safe anti-join against staging, stamp, append) through ``foreachBatch``.
Staging itself is the state: keys written by earlier micro-batches are staged,
so they are excluded like keys staged before the stream began, and the result
does not depend on where micro-batch boundaries fall (answers arrive in
landed order). Answer ids already handled are logged in a small table, so a
landed copy in a later micro-batch adds nothing, not even quarantine rows.

What a micro-batch appends to a table is published under the stream's id and
the micro-batch's number. One that runs again after a failure finds what it
had published before it and goes on from there.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitload import schemas
from orbitload.operators.incremental import anti_join, first_landed_wins, stamp_lineage
from orbitload.operators.parse import prepare_session
from orbitload.plans.catalog_load import page_objects
from orbitload.plans.feed_load import append_counted, new_daily_rows, parsed_elements, problems_of
from orbitload.plans.runs import open_run, utc_now
from orbitload.session import checkpoint_root
from orbitload.sources.tables import Warehouse

PROCESSED = T.StructType([T.StructField("response_id", T.LongType()), T.StructField("run_id", T.StringType())])


def read_landing_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed answers from the Parquet files under ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def default_checkpoint(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/streams/{name}"


def _unseen(batch: DataFrame, warehouse: Warehouse, log_table: str) -> DataFrame:
    seen = warehouse.read(log_table).select(F.col("response_id").alias("_seen_id"))
    return batch.join(seen, batch["response_id"] == seen["_seen_id"], "left_anti")


class Batch:
    """Appends of one micro-batch, each made once however often the micro-batch runs."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse, self.name = warehouse, name

    def append(self, table: str, rows: DataFrame) -> int:
        """The number of rows appended now."""
        if self.warehouse.holds(table, self.name):
            return 0
        return append_counted(self.warehouse, table, rows, batch=self.name)


def _run_stream(source: DataFrame, handler, warehouse: Warehouse, checkpoint: str, name: str) -> None:
    # A stream works in a copy of the session. Were they prepared differently, frames that it persists would be computed again for each use.
    prepare_session(warehouse.spark)
    started: Future[str] = Future()
    query = (
        source.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(lambda rows, number: handler(rows, Batch(warehouse, f"{started.result()}-{number}")))
        .start()
    )
    started.set_result(str(query.id))  # kept in the checkpoint, so the same after a restart
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_feed_load(
    warehouse: Warehouse,
    source: DataFrame,
    run_id: str,
    run_start: dt.datetime,
    checkpoint: str | None = None,
    clock=utc_now,
) -> int:
    """Load every landed feed answer not yet processed into ``stg_neo_daily``.

    Logs the invocation in the ledger; returns the rows written.
    """
    spark = warehouse.spark
    warehouse.ensure("feed_stream_seen", PROCESSED)
    warehouse.ensure("feed_quarantine", schemas.FEED_QUARANTINE)
    checkpoint = checkpoint or default_checkpoint(spark, f"{warehouse.namespace}_feed")
    written = [0]

    def handle(answers: DataFrame, batch: Batch) -> None:
        fresh = _unseen(answers, warehouse, "feed_stream_seen")
        parsed = parsed_elements(fresh).persist()
        try:
            batch.append("feed_quarantine", problems_of(parsed, run_id))
            records = parsed.where(F.col("reason").isNull() & F.col("position").isNotNull())
            rows = new_daily_rows(records, warehouse.read("stg_neo_daily"), run_id, run_start)
            written[0] += batch.append("stg_neo_daily", rows)
            batch.append("feed_stream_seen", fresh.select("response_id").distinct().withColumn("run_id", F.lit(run_id)))
        finally:
            parsed.unpersist()

    open_run(warehouse, run_id, schemas.DAILY_LOAD, run_start)
    try:
        _run_stream(source, handle, warehouse, checkpoint, f"feed_load_{warehouse.namespace}")
    except Exception as error:
        warehouse.close_run(run_id, schemas.FAILED, f"{type(error).__name__}: {error}"[:200], written[0], clock())
        raise
    warehouse.close_run(run_id, schemas.SUCCESS, schemas.DAILY_SUCCESS_MESSAGE, written[0], clock())
    return written[0]


def stream_catalog_load(
    warehouse: Warehouse,
    source: DataFrame,
    run_id: str,
    run_start: dt.datetime,
    checkpoint: str | None = None,
    clock=utc_now,
) -> int:
    """Append each body the first time a usable landed page lists it."""
    spark = warehouse.spark
    warehouse.ensure("browse_stream_seen", PROCESSED)
    warehouse.ensure("browse_quarantine", schemas.BROWSE_QUARANTINE)
    checkpoint = checkpoint or default_checkpoint(spark, f"{warehouse.namespace}_catalogue")
    written = [0]

    def handle(answers: DataFrame, batch: Batch) -> None:
        fresh = _unseen(answers, warehouse, "browse_stream_seen")
        parsed = page_objects(fresh, every_answer=True).persist()
        try:
            batch.append("browse_quarantine", parsed.where(F.col("reason").isNotNull()).select(
                "response_id", "position", "reason", F.lit(run_id).alias("run_id")))
            records = parsed.where(F.col("reason").isNull() & F.col("position").isNotNull())
            firsts = first_landed_wins(records, ["id"])
            new = anti_join(firsts, warehouse.read("stg_neo_legacy"), ["id"], null_safe=True)
            rows = stamp_lineage(new.select(*schemas.CATALOG_COLUMNS), run_id, schemas.LEGACY_LOAD, run_start)
            written[0] += batch.append("stg_neo_legacy", rows)
            batch.append("browse_stream_seen", fresh.select("response_id").distinct().withColumn("run_id", F.lit(run_id)))
        finally:
            parsed.unpersist()

    open_run(warehouse, run_id, schemas.LEGACY_LOAD, run_start)
    try:
        _run_stream(source, handle, warehouse, checkpoint, f"catalogue_load_{warehouse.namespace}")
    except Exception as error:
        warehouse.close_run(run_id, schemas.FAILED, f"{type(error).__name__}: {error}"[:200], written[0], clock())
        raise
    warehouse.close_run(run_id, schemas.SUCCESS, schemas.LEGACY_SUCCESS_MESSAGE, written[0], clock())
    return written[0]
