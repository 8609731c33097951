"""Flattening and validation of landed answers, repeated landings removed.

A landed answer may repeat exactly (it landed twice); copies share their
``response_id``. Copies are removed *after* parsing, on the small parsed rows,
so raw bodies are never shuffled. Parsed rows carry ``(response_id, day,
position)``, so ``distinct`` removes exactly the copies; it runs as a hash
aggregate (partial before the shuffle), where ``dropDuplicates`` on a key
subset would sort to keep the other string columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitload.operators.parse import (
    browse_documents,
    browse_elements,
    feed_day_arrays,
    feed_documents,
    feed_elements,
)
from orbitload.schemas import CATALOG_COLUMNS, DAILY_COLUMNS

RESPONSE_CONTEXT = ["response_id", "run_id", "landed_at", "requested_at"]


def feed_records(responses: DataFrame, valid_only: bool = True) -> DataFrame:
    """Parsed feed elements of usable answers, one row per landed element.

    Columns: the response context (``response_id``, ``run_id``, ``landed_at``,
    ``requested_at``, ``window_start``, ``window_end``), ``day``, ``position``,
    the ten daily fields and ``reason``. With ``valid_only`` only valid
    records are kept.
    """
    elements = feed_elements(feed_documents(responses)).distinct()
    if valid_only:
        elements = elements.where(F.col("reason").isNull())
    return elements


def flatten_feed(responses: DataFrame) -> DataFrame:
    """One typed daily record per valid object of each usable feed answer."""
    return feed_records(responses).select("response_id", *DAILY_COLUMNS)


def validate_feed_responses(responses: DataFrame) -> DataFrame:
    """Every feed answer or record a load must reject, with the first reason.

    Answer-level problems have NULL ``date`` and ``position``.
    """
    documents = feed_documents(responses)
    bad_answers = (
        documents.where(F.col("response_reason").isNotNull())
        .select(
            "response_id",
            F.lit(None).cast("date").alias("date"),
            F.lit(None).cast("int").alias("position"),
            F.col("response_reason").alias("reason"),
        )
        .distinct()
    )
    bad_records = (
        feed_elements(documents)
        .where(F.col("reason").isNotNull())
        .select("response_id", "day", "date", F.col("position").cast("int"), "reason")
        .distinct()
        .drop("day")
    )
    return bad_answers.unionByName(bad_records)


def explode_day_map(responses: DataFrame) -> DataFrame:
    """Days inside each usable feed answer, object counts and window check."""
    return (
        feed_day_arrays(feed_documents(responses))
        .select(
            "response_id",
            "day",
            "date",
            F.coalesce(F.array_size("objects"), F.lit(0)).cast("bigint").alias("n_objects"),
            F.col("date").between(F.col("window_start"), F.col("window_end")).alias("in_window"),
        )
        .distinct()
        .drop("day")
    )


def browse_records(responses: DataFrame, valid_only: bool = True) -> DataFrame:
    """Parsed catalogue objects of usable pages, one row per landed object
    (without the raw approach arrays; see ``browse_elements`` for those)."""
    elements = browse_elements(browse_documents(responses)).drop("approaches").distinct()
    if valid_only:
        elements = elements.where(F.col("reason").isNull())
    return elements


def flatten_browse(responses: DataFrame) -> DataFrame:
    """One typed catalogue record per valid object, with its page number."""
    return browse_records(responses).select("response_id", "page", *CATALOG_COLUMNS)


def validate_browse_responses(responses: DataFrame) -> DataFrame:
    """Every catalogue page or object a load must reject, with the first reason."""
    documents = browse_documents(responses)
    bad_pages = (
        documents.where(F.col("response_reason").isNotNull())
        .select("response_id", F.lit(None).cast("int").alias("position"), F.col("response_reason").alias("reason"))
        .distinct()
    )
    bad_objects = (
        browse_elements(documents)
        .where(F.col("reason").isNotNull())
        .select("response_id", F.col("position").cast("int"), "reason")
        .distinct()
    )
    return bad_pages.unionByName(bad_objects)


def page_metadata(responses: DataFrame) -> DataFrame:
    """Page number, page total, element total and object count of each
    answered page (status 200, body a JSON object)."""
    return (
        browse_documents(responses)
        .where(F.col("is_object"))
        .select(
            "response_id",
            "page_requested",
            "page_number",
            "total_pages",
            "total_elements",
            F.array_size("objects").cast("bigint").alias("n_objects"),
            (F.col("page_number") == F.col("page_requested")).alias("matches"),
        )
        .distinct()
    )


def usable_browse_pages(responses: DataFrame) -> DataFrame:
    """One row per usable catalogue answer: response context, page metadata."""
    return (
        browse_documents(responses)
        .where(F.col("response_reason").isNull())
        .select(*RESPONSE_CONTEXT, "page_requested", "page_number", "total_pages")
        .distinct()
    )


def usable_feed_answers(responses: DataFrame) -> DataFrame:
    """One row per usable feed answer: response context and window."""
    return (
        feed_documents(responses)
        .where(F.col("response_reason").isNull())
        .select(*RESPONSE_CONTEXT, "window_start", "window_end")
        .distinct()
    )
