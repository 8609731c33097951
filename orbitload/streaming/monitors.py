"""Ledger merging, fetch health and hazard alerts as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitload import schemas
from orbitload.functions.time import micros_between
from orbitload.operators.control import ControlError
from orbitload.operators.parse import feed_documents, feed_elements
from orbitload.sources.tables import Warehouse
from orbitload.streaming.loads import Batch, _run_stream, default_checkpoint


def stream_close_runs(warehouse: Warehouse, closures: DataFrame, checkpoint: str | None = None) -> DataFrame:
    """Merge each micro-batch of run closures into the stored ledger.

    Identical repeats count once. A run with two different closures, within a
    batch or across batches, stops the stream with an error before its batch
    changes anything. Applied closures are kept in ``closures_applied``.
    """
    warehouse.ensure("closures_applied", schemas.RUN_CLOSURES)
    checkpoint = checkpoint or default_checkpoint(warehouse.spark, f"{warehouse.namespace}_closures")

    def handle(batch: DataFrame, _: Batch) -> None:
        applied = warehouse.read("closures_applied")
        candidates = batch.distinct().unionByName(applied).distinct()
        clash = candidates.groupBy("run_id").count().where(F.col("count") > 1).limit(1).collect()
        if clash:
            raise ControlError(f"run {clash[0]['run_id']} has conflicting closures")
        new = batch.distinct().exceptAll(applied.distinct())
        warehouse.close_runs(new)
        warehouse.append("closures_applied", new)

    _run_stream(closures, handle, warehouse, checkpoint, f"close_runs_{warehouse.namespace}")
    return warehouse.read("run_ledger")


def status_class(status) -> F.Column:
    return (
        F.when(status.isNull(), "none")
        .when(status.between(200, 299), "2xx")
        .when(status.between(400, 499), "4xx")
        .when(status.between(500, 599), "5xx")
        .otherwise("other")
    )


def fetch_health(responses: DataFrame) -> DataFrame:
    """Hourly answers by status class and how many landed over an hour late.

    Works on a stream: copies are removed by a streaming ``dropDuplicates`` on
    ``response_id`` (no watermark, so late rows are never dropped; its state
    grows with the number of answers and belongs in RocksDB), then a stateful
    count per hour and class.
    """
    late = micros_between(F.col("requested_at"), F.col("landed_at")) > F.lit(3_600_000_000)
    return (
        responses.select("response_id", "requested_at", "landed_at", "http_status")
        .dropDuplicates(["response_id"])
        .groupBy(
            F.date_trunc("hour", "requested_at").cast("timestamp_ntz").alias("hour"),
            status_class(F.col("http_status")).alias("status_class"),
        )
        .agg(F.count(F.lit(1)).alias("n_responses"), F.sum(late.cast("bigint")).alias("n_late"))
        .select("hour", "status_class", "n_responses", F.coalesce("n_late", F.lit(0)).cast("bigint").alias("n_late"))
    )


def stream_fetch_health(warehouse: Warehouse, responses: DataFrame, checkpoint: str | None = None) -> DataFrame:
    """Maintain ``fetch_health`` (hour, status class) from the landing stream."""
    checkpoint = checkpoint or default_checkpoint(warehouse.spark, f"{warehouse.namespace}_fetch_health")

    def handle(batch: DataFrame, _: Batch) -> None:
        warehouse.replace("fetch_health", batch)

    query = (
        fetch_health(responses)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(handle)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return warehouse.read("fetch_health")


def hazard_first_seen(responses: DataFrame) -> DataFrame:
    """Per hazardous body, its earliest landed answer and smallest day in it.

    A stateful ``min`` per id over ``(landed_at, response_id, date)``: a record
    that arrives later but landed earlier still wins, and landed copies cannot
    change a minimum, so no de-duplication state is needed.
    """
    records = feed_elements(feed_documents(responses)).where(
        F.col("reason").isNull() & F.col("is_potentially_hazardous") & F.col("id").isNotNull()
    )
    return records.groupBy("id").agg(F.min(F.struct("landed_at", "response_id", "date")).alias("_f")).select(
        "id",
        F.col("_f.response_id").alias("first_response_id"),
        F.col("_f.landed_at").alias("first_landed_at"),
        F.col("_f.date").alias("date"),
    )


def stream_hazard_first_seen(warehouse: Warehouse, responses: DataFrame, checkpoint: str | None = None) -> DataFrame:
    """Maintain ``hazard_first_seen`` with the rows each micro-batch updated."""
    checkpoint = checkpoint or default_checkpoint(warehouse.spark, f"{warehouse.namespace}_hazard")
    empty = "id string, first_response_id bigint, first_landed_at timestamp_ntz, date date"
    if not warehouse.exists("hazard_first_seen"):
        warehouse.create("hazard_first_seen", warehouse.spark.createDataFrame([], empty))

    def handle(batch: DataFrame, _: Batch) -> None:
        current = warehouse.read("hazard_first_seen")
        kept = current.join(batch.select(F.col("id").alias("_u_id")), current["id"] == F.col("_u_id"), "left_anti")
        warehouse.replace("hazard_first_seen", kept.unionByName(batch))

    query = (
        hazard_first_seen(responses)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(handle)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return warehouse.read("hazard_first_seen")
