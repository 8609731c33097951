"""Reading landed service answers with declared schemas.

The landing tables replace a loop of one HTTP request per date window:
answers are fetched (see :mod:`orbitload.sources.fetch`) and landed once,
then every load and report scans them. Filters on the window or page columns
reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitload import schemas
from orbitload.operators.flatten import usable_browse_pages


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet table at ``path`` read with a declared schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


def spread(frame: DataFrame) -> DataFrame:
    """The scan dealt over as many partitions as ``spark.orbitload.landingPartitions`` says, if set.

    Parsing bodies is the heavy step and runs where the rows are. A landing
    table of many files needs no setting; one of a few files that cannot be
    split is parsed by a few tasks without it.
    """
    partitions = frame.sparkSession.conf.get("spark.orbitload.landingPartitions", None)
    return frame.repartition(int(partitions)) if partitions else frame


def read_feed_responses(spark: SparkSession, path: str) -> DataFrame:
    return spread(read_table(spark, path, schemas.FEED_RESPONSES))


def read_browse_responses(spark: SparkSession, path: str) -> DataFrame:
    return spread(read_table(spark, path, schemas.BROWSE_RESPONSES))


def source_date_range(feed_responses: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Distinct landed feed answers whose window lies inside ``[first_day, last_day]``.

    Windows that only overlap the range are left out. Copies of an answer
    (same ``response_id``) collapse to one; the window filter is applied
    before that shuffle and is pushed into the scan.
    """
    return (
        feed_responses.where(
            (F.col("window_start") >= F.lit(first_day)) & (F.col("window_end") <= F.lit(last_day))
        )
        .dropDuplicates(["response_id"])
    )


def source_paged(browse_responses: DataFrame, first_page: int = 0, n_pages: int = 3) -> DataFrame:
    """Newest usable landed answer for each page ``first_page .. first_page+n_pages-1``.

    Ties on ``landed_at`` go to the larger ``response_id``. The page filter is
    pushed into the scan; the choice is a per-page max aggregate over small
    parsed rows, and the chosen ids (at most ``n_pages``) are broadcast to
    pick the bodies.
    """
    last = first_page + n_pages - 1
    scoped = browse_responses.where(F.col("page_requested").between(first_page, last))
    newest = (
        usable_browse_pages(scoped)
        .groupBy(F.col("page_requested").alias("page"))
        .agg(F.max(F.struct("landed_at", "response_id")).alias("_pick"))
        .select("page", F.col("_pick.response_id").alias("response_id"))
    )
    picked = scoped.select("response_id", "run_id", "landed_at", "body").join(
        F.broadcast(newest), "response_id"
    )
    # At most n_pages answers (times their landed copies) reach this shuffle.
    return picked.dropDuplicates(["page"]).select("page", "response_id", "run_id", "landed_at", "body")
