"""The daily feed load: landed answers in scope -> new daily staging rows.

One load is a handful of Spark jobs, whatever the number of windows:

1. resolve mode and start day from the control tables (bounded values);
2. parse every in-scope answer once (narrow, at the scan) and keep the parsed
   elements, far smaller than the raw bodies;
3. in ``stop`` mode find the first rejected answer in landed order (one
   aggregate) and drop it and everything after it; in ``quarantine`` mode
   append every problem to the quarantine table instead;
4. keep, per ``(id, date)``, the records of the answer that landed first, drop
   keys already staged (null-safe anti-join), stamp lineage and append in one
   write job. The row count is taken from the write itself (an
   :class:`~pyspark.sql.Observation`), not by re-reading staging.

The load can run in ``slices`` of answers in landed order, each committed on
its own: the anti-join against staging then also covers the earlier slices,
so a load killed between slices is finished by simply starting it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orbitload import schemas
from orbitload.functions.time import ntz
from orbitload.operators.control import refresh_start, resolve_mode, resolve_start
from orbitload.operators.incremental import anti_join, first_landed_wins, stamp_lineage
from orbitload.operators.parse import feed_documents, feed_elements
from orbitload.plans.runs import PartialFailure, RunResult, run_logged, utc_now
from orbitload.sources.tables import TableStore

KEYS = ["id", "date"]


def in_scope(feed_responses: DataFrame, start: dt.date, today: dt.date | None) -> DataFrame:
    """Answers with ``window_start >= start`` (and ``window_end <= today``).

    Only a filter, pushed into the scan; landed copies are removed later on
    the parsed rows, so raw bodies are not shuffled.
    """
    scoped = feed_responses.where(F.col("window_start") >= F.lit(start))
    if today is not None:
        scoped = scoped.where(F.col("window_end") <= F.lit(today))
    return scoped


def parsed_elements(responses: DataFrame) -> DataFrame:
    """All elements of the answers plus one row per rejected answer.

    Rejected answers appear with NULL ``position`` and their answer-level
    reason; copies are removed on the parsed rows. Every row carries its
    answer's window, so the result can be stored once and scoped later
    (see :mod:`orbitload.plans.refine`).
    """
    context = ["response_id", "landed_at", "run_id", "window_start", "window_end"]
    elements = feed_elements(feed_documents(responses), every_answer=True)
    element, rejected = F.col("position").isNotNull(), F.col("response_reason").isNotNull()
    # Copies of an answer give identical parsed rows; distinct removes them.
    return elements.where(element | rejected).select(
        *context, "day", F.col("position").cast("int"),
        F.when(element, F.col("reason")).otherwise(F.col("response_reason")).alias("reason"), *schemas.DAILY_COLUMNS,
    ).distinct()


def problems_of(parsed: DataFrame, run_id: str) -> DataFrame:
    """Quarantine rows: every rejected answer and record, tagged with the run."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "response_id", "date", "position", "reason", F.lit(run_id).alias("run_id")
    )


def first_rejection(parsed: DataFrame):
    """``(landed_at, response_id)`` of the first answer with any problem, or None."""
    row = parsed.where(F.col("reason").isNotNull()).agg(
        F.min(F.struct("landed_at", "response_id")).alias("first")
    ).first()
    return row["first"] if row else None


def before(limit) -> F.Column:
    """Rows of answers that landed before ``limit`` = ``(landed_at, response_id)``."""
    landed, response = ntz(limit[0]), F.lit(limit[1]).cast("bigint")
    return (F.col("landed_at") < landed) | ((F.col("landed_at") == landed) & (F.col("response_id") < response))


def date_bounds(records: DataFrame):
    """Smallest and largest ``date`` of a batch (one small aggregate), or None."""
    row = records.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    return None if row is None or row["lo"] is None else (row["lo"], row["hi"])


def staged_in(staged: DataFrame, bounds) -> DataFrame:
    """Staged rows that can share a key with a batch dated within ``bounds``.

    The range becomes a pushed Parquet filter, so staged files and row groups
    of other dates are skipped instead of scanning every staged key (dynamic
    partition pruning does not apply to anti-joins). NULL dates are kept, as a
    NULL date matches a NULL date.
    """
    if bounds is None:
        return staged.where(F.col("date").isNull())
    lo, hi = bounds
    return staged.where(F.col("date").between(F.lit(lo), F.lit(hi)) | F.col("date").isNull())


def new_daily_rows(records: DataFrame, staged: DataFrame, run_id: str, run_start: dt.datetime, bounds="scan",
                   order=("landed_at", "response_id")) -> DataFrame:
    """Valid records to append: first-landed per key, not yet staged, stamped.

    ``bounds`` are the batch's date bounds (see :func:`date_bounds`); by
    default they are computed here. ``order`` says which answer is first.
    """
    if bounds == "scan":
        bounds = date_bounds(records)
    firsts = first_landed_wins(records, KEYS, order)
    fresh = anti_join(firsts, staged_in(staged, bounds), KEYS, null_safe=True)
    return stamp_lineage(fresh.select(*schemas.DAILY_COLUMNS), run_id, schemas.DAILY_LOAD, run_start)


def append_counted(store: TableStore, table: str, rows: DataFrame, **options: str) -> int:
    """Append ``rows`` in one write job and return how many were written; ``options`` go to the store.

    The count is observed on the write itself; a write path that reports no
    observation is an error rather than a silent 0.
    """
    observation = Observation()
    store.append(table, rows.observe(observation, F.count(F.lit(1)).alias("n")), **options)
    observed = observation.get
    if "n" not in observed:
        raise RuntimeError(f"the append to {table} reported no row count")
    return int(observed["n"])


def _slices(parsed: DataFrame, n: int):
    """Landed-time bounds splitting the answers into about ``n`` slices."""
    if n <= 1:
        return [None]
    micros = parsed.select(F.unix_micros(F.col("landed_at").cast("timestamp")).alias("t")).distinct()
    cuts = sorted(set(micros.approxQuantile("t", [i / n for i in range(1, n)], 0.001)))
    bounds = [None, *cuts, None]
    return list(zip(bounds[:-1], bounds[1:]))


def _slice_filter(bound):
    """Rows landed in ``(lo, hi]``; an open end is unbounded."""
    if bound is None:
        return F.lit(True)
    lo, hi = bound
    t = F.unix_micros(F.col("landed_at").cast("timestamp"))
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (t > F.lit(int(lo)))
    if hi is not None:
        cond = cond & (t <= F.lit(int(hi)))
    return cond


def load_feed(
    store: TableStore,
    feed_responses: DataFrame | None,
    run_id: str,
    run_start: dt.datetime,
    today: dt.date | None,
    on_problem: str = "stop",
    refresh: bool = False,
    lookback_days: int = 0,
    slices: int = 1,
    after_slice: Callable[[int], None] | None = None,
    clock: Callable[[], dt.datetime] = utc_now,
    refined: DataFrame | None = None,
) -> RunResult:
    """Run one logged feed load into ``stg_neo_daily``.

    ``on_problem``: ``"stop"`` ends the load at the first rejected answer in
    landed order (earlier answers are written, the run closes FAILED);
    ``"quarantine"`` sets problems aside in ``feed_quarantine`` and goes on.
    ``refresh`` forces a full load from the ``s_full_refresh_date_ts``
    parameter. ``today=None`` takes every landed answer from the start day on.
    ``refined`` replaces ``feed_responses`` with answers parsed earlier by
    :func:`orbitload.plans.refine.refine_feed`, so no body is parsed again.
    """
    if on_problem not in ("stop", "quarantine"):
        raise ValueError(f"unknown on_problem: {on_problem!r}")

    def body() -> int:
        params = store.read("load_params")
        if refresh:
            start = refresh_start(params)
        else:
            start = resolve_start(resolve_mode(params), store.read("run_ledger"), lookback_days)
        if refined is not None:
            parsed = in_scope(refined, start, today).persist(StorageLevel.MEMORY_AND_DISK)
        else:
            parsed = parsed_elements(in_scope(feed_responses, start, today)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return _write(store, parsed, run_id, run_start, on_problem, slices, after_slice)
        finally:
            parsed.unpersist()

    return run_logged(store, run_id, schemas.DAILY_LOAD, run_start, schemas.DAILY_SUCCESS_MESSAGE, body, clock)


def _write(store, parsed, run_id, run_start, on_problem, slices, after_slice) -> int:
    stop_at = None
    if on_problem == "stop":
        stop_at = first_rejection(parsed)
        if stop_at is not None:
            parsed = parsed.where(before(stop_at))
    else:
        store.append("feed_quarantine", problems_of(parsed, run_id))
    records = parsed.where(F.col("reason").isNull() & F.col("position").isNotNull())
    written = 0
    try:
        for number, bound in enumerate(_slices(records, slices)):
            batch = new_daily_rows(records.where(_slice_filter(bound)), store.read("stg_neo_daily"), run_id, run_start)
            written += append_counted(store, "stg_neo_daily", batch)
            if after_slice is not None:
                after_slice(number)
    except Exception as error:
        # Slices committed before the failure stay written and are counted.
        raise PartialFailure(f"{type(error).__name__}: {error}", written) from error
    if stop_at is not None:
        raise PartialFailure(
            f"RejectedAnswer: feed answer {stop_at[1]} landed at {stop_at[0]} failed validation", written
        )
    return written


def rebuild_staging_from_landing(feed_responses: DataFrame) -> DataFrame:
    """Daily staging recomputed from landed answers alone.

    Every valid record of every usable answer, keeping per ``(id, date)`` the
    records of the answer that landed first; with ``response_id`` and the
    landing run's ``run_id``.
    """
    from orbitload.operators.flatten import feed_records

    records = feed_records(feed_responses)
    return first_landed_wins(records, KEYS).select(*schemas.DAILY_COLUMNS, "response_id", "run_id")
