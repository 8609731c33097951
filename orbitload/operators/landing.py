"""Monitors over the landing tables: coverage, redundancy, lateness, status.

Every report parses bodies narrowly (per row) and shuffles only small parsed
rows. Reports over the calendar (coverage gaps) are bounded by the number of
days in the requested range, not by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from orbitload.functions.time import micros_between
from orbitload.operators.control import plan_ranges
from orbitload.operators.flatten import browse_records, usable_browse_pages, usable_feed_answers
from orbitload.operators.parse import feed_documents, feed_elements
from orbitload.functions import whole_number


def covered_days(feed_responses: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Distinct days in ``[first_day, last_day]`` inside the window of some
    usable feed answer. Distinct windows are taken before exploding days, so the
    explode is bounded by the calendar, not by the number of answers."""
    a, b = F.lit(first_day), F.lit(last_day)
    windows = (
        usable_feed_answers(feed_responses)
        .select(F.greatest("window_start", a).alias("s"), F.least("window_end", b).alias("e"))
        .where(F.col("s") <= F.col("e"))
        .distinct()
    )
    return windows.select(F.explode(F.sequence("s", "e")).alias("day")).distinct()


def feed_coverage_gaps(spark: SparkSession, feed_responses: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Maximal runs of days in ``[first_day, last_day]`` no usable answer covers."""
    if first_day > last_day:
        return spark.createDataFrame([], "gap_start date, gap_end date, n_days bigint")
    calendar = spark.createDataFrame([(first_day, last_day)], "a date, b date").select(
        F.explode(F.sequence("a", "b")).alias("day")
    )
    uncovered = calendar.join(covered_days(feed_responses, first_day, last_day), "day", "left_anti")
    # Gaps and islands: consecutive days share day - rank. The window runs over
    # at most one row per calendar day of the range.
    island = F.date_sub(F.col("day"), F.row_number().over(Window.orderBy("day")).cast("int"))
    return (
        uncovered.withColumn("_island", island)
        .groupBy("_island")
        .agg(F.min("day").alias("gap_start"), F.max("day").alias("gap_end"))
        .select(
            "gap_start",
            "gap_end",
            (F.datediff("gap_end", "gap_start") + 1).cast("bigint").alias("n_days"),
        )
    )


def plan_gap_windows(spark: SparkSession, feed_responses: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Seven-day request windows, aligned to each gap's first day, covering
    exactly the uncovered days."""
    return plan_ranges(feed_coverage_gaps(spark, feed_responses, first_day, last_day))


def feed_window_inventory(feed_responses: DataFrame) -> DataFrame:
    """Answers, usable answers, asking runs and newest usable landing per window."""
    usable = F.col("response_reason").isNull()
    return (
        feed_documents(feed_responses)
        .groupBy("window_start", "window_end")
        .agg(
            F.countDistinct("response_id").alias("n_responses"),
            F.countDistinct(F.when(usable, F.col("response_id"))).alias("n_usable"),
            F.countDistinct("run_id").alias("n_runs"),
            F.max(F.when(usable, F.col("landed_at"))).alias("last_usable_landed"),
        )
    )


def redundant_fetches(feed_responses: DataFrame) -> DataFrame:
    """Days covered by more than one usable answer, with the runs that asked."""
    return (
        usable_feed_answers(feed_responses)
        .select("response_id", "run_id", F.explode(F.sequence("window_start", "window_end")).alias("date"))
        .groupBy("date")
        .agg(
            F.countDistinct("response_id").alias("n_responses"),
            F.sort_array(F.collect_set("run_id")).alias("run_ids"),
        )
        .where(F.col("n_responses") > 1)
    )


def _landing_meta(frame: DataFrame, source: str) -> DataFrame:
    return frame.select(
        F.lit(source).alias("source"),
        "response_id",
        "run_id",
        "requested_at",
        "landed_at",
        "http_status",
        F.coalesce(F.char_length("body"), F.lit(0)).cast("bigint").alias("body_chars"),
    ).distinct()


def late_landings(feed_responses: DataFrame, browse_responses: DataFrame, threshold: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Answers that landed more than ``threshold`` after they were requested."""
    limit_us = int(threshold / dt.timedelta(microseconds=1))
    meta = _landing_meta(feed_responses, "feed").unionByName(_landing_meta(browse_responses, "browse"))
    delay = micros_between(F.col("requested_at"), F.col("landed_at"))
    return meta.where(delay > limit_us).select(
        "source",
        "response_id",
        "run_id",
        "requested_at",
        "landed_at",
        F.floor(delay / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def response_status_daily(feed_responses: DataFrame, browse_responses: DataFrame) -> DataFrame:
    """Answers and body characters per service, request day and HTTP status."""
    meta = _landing_meta(feed_responses, "feed").unionByName(_landing_meta(browse_responses, "browse"))
    return meta.groupBy("source", F.to_date("requested_at").alias("day"), "http_status").agg(
        F.countDistinct("response_id").alias("n_responses"), F.sum("body_chars").alias("body_chars")
    )


def catalog_page_overlap(browse_responses: DataFrame) -> DataFrame:
    """Bodies the shifting catalogue listed on more than one page."""
    return (
        browse_records(browse_responses)
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.countDistinct("page").alias("n_pages"), F.sort_array(F.collect_set("page")).alias("pages"))
        .where(F.col("n_pages") > 1)
    )


def catalog_page_gaps(spark: SparkSession, browse_responses: DataFrame) -> DataFrame:
    """Pages ``0 .. T-1`` with no usable landed answer, T from the newest answer."""
    from orbitload.operators.control import catalogue_total_pages

    usable = usable_browse_pages(browse_responses)
    total = catalogue_total_pages(usable)
    pages = spark.range(total).select(F.col("id").alias("page"))
    return pages.join(usable.select(F.col("page_requested").alias("page")), "page", "left_anti")


def element_count_check(feed_responses: DataFrame) -> DataFrame:
    """Usable feed answers whose declared ``element_count`` differs from the
    number of objects their day map actually holds (a sign of a cut or
    mangled answer that still parses). A missing or non-whole count differs.
    """
    documents = feed_documents(feed_responses, element_count=lambda doc: whole_number(doc, "$.element_count"))
    counted = documents.where(F.col("response_reason").isNull()).select(
        "response_id",
        "element_count",
        F.aggregate(
            F.map_values("days"),
            F.lit(0).cast("bigint"),
            lambda acc, v: acc + F.coalesce(F.array_size(F.try_variant_get(v, "$", "array<variant>")), F.lit(0)),
        ).alias("n_objects"),
    )
    return (
        counted.distinct()
        .where(~F.col("element_count").eqNullSafe(F.col("n_objects")))
        .select("response_id", "element_count", "n_objects",
                (F.col("n_objects") - F.col("element_count")).alias("difference"))
    )


def feed_answer_index(feed_responses: DataFrame) -> DataFrame:
    """One row per landed feed answer: its landing facts, the answer-level
    rejection reason (NULL when usable), and counts of days, objects, valid
    and invalid records. A small table monitors can read instead of bodies."""
    from orbitload.operators.parse import feed_elements

    documents = feed_documents(feed_responses)
    answers = documents.select(
        "response_id", "run_id", "window_start", "window_end", "requested_at", "landed_at", "http_status",
        F.col("response_reason").alias("reason"),
        F.size(F.coalesce("days", F.create_map().cast("map<string,variant>"))).cast("bigint").alias("n_days"),
    ).distinct()
    counts = (
        feed_elements(documents)
        .select("response_id", "day", "position", "reason")
        .distinct()
        .groupBy(F.col("response_id").alias("_e_id"))
        .agg(
            F.count(F.lit(1)).alias("n_objects"),
            F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_invalid"),
        )
    )
    joined = answers.join(counts, answers["response_id"] == counts["_e_id"], "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        *answers.columns,
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("n_objects", "n_valid", "n_invalid")],
    )


def feed_element_quality_daily(feed_responses: DataFrame) -> DataFrame:
    """Per day key of usable feed answers: valid records and rejected ones by
    reason (landed copies once), to see which days the service answers badly."""
    from orbitload.operators.parse import feed_elements

    elements = feed_elements(feed_documents(feed_responses)).select(
        "response_id", "day", "date", "position", "reason"
    ).distinct()

    def n(reason):
        test = F.col("reason").isNull() if reason is None else F.col("reason") == reason
        return F.count(F.when(test, 1))

    return elements.groupBy("date").agg(
        n(None).alias("n_valid"),
        n("missing_id").alias("n_missing_id"),
        n("no_approach").alias("n_no_approach"),
        n("bad_number").alias("n_bad_number"),
    )


def answer_uses(responses: DataFrame) -> DataFrame:
    """What each landed feed answer is still needed for; answers without a use can be archived.

    ``n_first`` and ``n_last`` count the ``(id, date)`` keys for which no
    other answer with a valid record landed before or after it. The last
    usable answer for a window is needed as well, as it shows that the window
    is covered. Answers are parsed once: every answer, record key and window
    becomes a group of one aggregate, which keeps its first and last answer.
    """
    elements = feed_elements(feed_documents(responses), every_answer=True)

    def group(kind, id=None, first=None, last=None):
        return F.struct(F.lit(kind).alias("kind"), (F.col(id) if id else F.lit(None)).cast("string").alias("id"),
                        *[(F.col(c) if c else F.lit(None)).cast("date").alias(n) for n, c in (("first", first), ("last", last))])

    groups = F.array(group("answer", "response_id"),
                     F.when(F.col("response_reason").isNull(), group("window", None, "window_start", "window_end")),
                     F.when(F.col("position").isNotNull() & F.col("reason").isNull(), group("record", "id", "date")))
    landed = F.struct("landed_at", "response_id")
    held = elements.select(F.explode(F.array_compact(groups)).alias("held"), landed.alias("landed")).groupBy("held").agg(
        F.min("landed").alias("first"), F.max("landed").alias("last"))
    record, no = (F.col("held.kind") == "record").cast("long"), F.lit(0).cast("long")
    uses = held.select(F.inline(F.array(
        F.struct(F.col("first.response_id").alias("response_id"), record.alias("n_first"), no.alias("n_last"), F.lit(False).alias("covers")),
        F.struct(F.col("last.response_id").alias("response_id"), no.alias("n_first"), record.alias("n_last"),
                 (F.col("held.kind") == "window").alias("covers")))))
    return uses.groupBy("response_id").agg(
        F.sum("n_first").alias("n_first"), F.sum("n_last").alias("n_last"),
        (~F.bool_or(F.col("covers") | (F.col("n_first") + F.col("n_last") > 0))).alias("archived"))
