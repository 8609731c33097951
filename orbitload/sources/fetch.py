"""Requesting the two services from the cluster and landing raw answers.

The request plan is a DataFrame (one row per window or page). It is spread
over ``concurrency`` partitions and each task requests its rows in turn with
:func:`pyspark.sql.DataFrame.mapInPandas`, so at most ``concurrency``
requests are in flight; rate-limited (429), failed (5xx) or unanswered
requests are retried with exponential backoff. The result is landed once by
the caller: fetching is a side effect, and a lazy plan would repeat the
requests on every action.

The transport is injectable: a callable ``(url, params, timeout) -> (status,
body)`` run on executors. The default speaks HTTP with the standard library.
Secrets such as an API key travel only inside the transport's parameters,
never in a DataFrame, a landed row or a ledger message.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitload import schemas
from orbitload.functions.time import utc_now
from orbitload.operators.parse import whole_number

Transport = Callable[[str, dict, float], "tuple[int | None, str | None]"]

FEED_URL = "https://api.nasa.gov/neo/rest/v1/feed"
BROWSE_URL = "https://api.nasa.gov/neo/rest/v1/neo/browse"
ANSWERS_HELD = 50  # answers that a task keeps before it passes them on
RETRY_STATUSES = {429, 500, 502, 503, 504}


def http_transport(url: str, params: dict, timeout: float) -> tuple[int | None, str | None]:
    """GET ``url`` with query ``params``; ``(None, None)`` when nothing came back."""
    query = urllib.parse.urlencode(params)
    try:
        with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as answer:
            return answer.status, answer.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError):
        return None, None


@dataclass
class FetchSettings:
    transport: Transport = http_transport
    url: str = FEED_URL
    secret_params: dict = field(default_factory=dict)
    timeout: float = 30.0
    retries: int = 4
    backoff: float = 1.0
    concurrency: int = 4


def request_answer(settings: FetchSettings, params: dict):
    status, body, requested = None, None, utc_now()
    for attempt in range(settings.retries + 1):
        requested = utc_now()
        status, body = settings.transport(settings.url, {**params, **settings.secret_params}, settings.timeout)
        if status is not None and status not in RETRY_STATUSES:
            break
        if attempt < settings.retries:
            time.sleep(settings.backoff * (2**attempt))
    return requested, utc_now(), status, body


def _answers(plan: DataFrame, settings: FetchSettings, to_params, key_columns, schema: str) -> DataFrame:
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), ANSWERS_HELD):
                rows = []
                for record in batch[first:first + ANSWERS_HELD].to_dict("records"):
                    requested, landed, status, body = request_answer(settings, to_params(record))
                    rows.append({**{k: record[k] for k in key_columns}, "requested_at": requested,
                                 "landed_at": landed, "http_status": status, "body": body})
                yield pd.DataFrame(rows, columns=[*key_columns, "requested_at", "landed_at", "http_status", "body"])

    spread = plan.repartition(max(1, settings.concurrency))
    return spread.mapInPandas(fetch, schema)


def fetch_feed_windows(plan: DataFrame, run_id: str, settings: FetchSettings) -> DataFrame:
    """Landing rows for every ``(window_start, window_end)`` of ``plan``.

    ``response_id`` hashes the run, the window and the request time, so each
    actual request has its own id and equal ids always mean landed copies
    (a retried task's rows replace the failed attempt's at commit).
    """
    def to_params(r):
        return {"start_date": r["window_start"].isoformat(), "end_date": r["window_end"].isoformat()}

    schema = ("window_start date, window_end date, requested_at timestamp_ntz, landed_at timestamp_ntz, "
              "http_status int, body string")
    fetched = _answers(plan.select("window_start", "window_end"), settings, to_params,
                       ["window_start", "window_end"], schema)
    return fetched.select(
        F.xxhash64(F.lit(run_id), "window_start", "window_end", "requested_at").alias("response_id"),
        F.lit(run_id).alias("run_id"),
        "window_start", "window_end", "requested_at", "landed_at", "http_status", "body",
    ).select(*schemas.FEED_RESPONSES.fieldNames())


def fetch_browse_pages(plan: DataFrame, run_id: str, settings: FetchSettings, page_size: int = 100) -> DataFrame:
    """Landing rows for every ``page`` of ``plan``."""
    def to_params(r):
        return {"page": int(r["page"]), "size": page_size}

    schema = "page bigint, requested_at timestamp_ntz, landed_at timestamp_ntz, http_status int, body string"
    fetched = _answers(plan.select("page"), settings, to_params, ["page"], schema)
    return fetched.select(
        F.xxhash64(F.lit(run_id), "page", "requested_at").alias("response_id"),
        F.lit(run_id).alias("run_id"),
        F.col("page").alias("page_requested"),
        F.lit(page_size).alias("page_size"),
        "requested_at", "landed_at", "http_status", "body",
    ).select(*schemas.BROWSE_RESPONSES.fieldNames())


def total_pages_of(answers: DataFrame) -> int | None:
    """``page.total_pages`` of the first landed catalogue answer, if it has one."""
    row = answers.select(whole_number(F.try_parse_json("body"), "$.page.total_pages").alias("t")).first()
    return None if row is None or row["t"] is None else int(row["t"])

