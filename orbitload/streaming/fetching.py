"""Requesting both services as a stream of requests.

Windows and pages to ask for arrive as rows, as a planner writes them. Each
micro-batch asks for those without a landed answer and lands what comes back,
error answers included. The stream's checkpoint remembers which requests were
taken up; answers of a micro-batch are published once, under its number. So a
stream that was stopped goes on where it was and asks for nothing whose answer
has landed. Only requests under way at that moment are repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitload import schemas
from orbitload.operators.incremental import anti_join
from orbitload.sources.fetch import FetchSettings, fetch_browse_pages, fetch_feed_windows
from orbitload.sources.tables import Warehouse
from orbitload.streaming.loads import Batch, _run_stream, default_checkpoint

# A request has either a window or a page.
REQUESTS = T.StructType([schemas.FEED_RESPONSES["window_start"], schemas.FEED_RESPONSES["window_end"], T.StructField("page", T.LongType())])


def stream_requests(warehouse: Warehouse, requests: DataFrame, run_id: str, feed: FetchSettings, catalogue: FetchSettings,
                    checkpoint: str | None = None) -> None:
    """Ask for every new window and page of the stream ``requests`` and land the answers, then stop."""
    warehouse.ensure("feed_responses", schemas.FEED_RESPONSES)
    warehouse.ensure("browse_responses", schemas.BROWSE_RESPONSES)

    def handle(asked: DataFrame, batch: Batch) -> None:
        windows = asked.where(F.col("page").isNull()).select("window_start", "window_end").distinct()
        pages = asked.where(F.col("page").isNotNull()).select("page").distinct()
        landed_pages = warehouse.read("browse_responses").select(F.col("page_requested").alias("page"))
        due = anti_join(windows, warehouse.read("feed_responses"), ["window_start", "window_end"])
        batch.append("feed_responses", fetch_feed_windows(due, run_id, feed))
        batch.append("browse_responses", fetch_browse_pages(anti_join(pages, landed_pages, ["page"]), run_id, catalogue))

    _run_stream(requests, handle, warehouse, checkpoint or default_checkpoint(warehouse.spark, f"{warehouse.namespace}_requests"),
                f"requests_{warehouse.namespace}")


def landed_answers(warehouse: Warehouse) -> DataFrame:
    """Landed answers of both services with what was asked."""
    feed = warehouse.read("feed_responses").select(
        F.lit("feed").alias("service"), "window_start", "window_end", F.lit(None).cast("long").alias("page"), "http_status", "body")
    pages = warehouse.read("browse_responses").select(
        F.lit("browse").alias("service"), F.lit(None).cast("date").alias("window_start"), F.lit(None).cast("date").alias("window_end"),
        F.col("page_requested").alias("page"), "http_status", "body")
    return feed.unionByName(pages)
