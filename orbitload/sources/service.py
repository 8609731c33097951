"""Both services as data sources that Spark reads, in batches or as a stream.

    spark.dataSource.register(feed_source(settings, run_id))
    answers = spark.read.format("neo_feed").option("start_date", "2024-01-01").load().coalesce(4)

Rows are those of the landing tables. Each window or page is a partition, so
Spark repeats only the request whose task was lost, and ``coalesce`` sets how
many requests are under way at once. Reading is requesting: write the rows to a
landing table first, and work from there.

As a stream, the feed is asked for the days since the last micro-batch, up to
today. The stream's checkpoint holds the next day to ask for, so a stream that
starts again asks only for days of which no micro-batch was completed. The
catalogue shifts between requests and has no such position; it is read in
batches only.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from orbitload import schemas
from orbitload.functions.time import utc_now
from orbitload.operators.control import FULL_WINDOW_DAYS, HISTORY_START
from orbitload.sources.fetch import BROWSE_URL, FetchSettings, request_answer


@dataclass
class Request(InputPartition):
    """One request: its parameters, and the landing columns that tell what was asked."""

    params: dict
    asked: dict


@dataclass
class Requester:
    """Asks a service and gives rows of its landing table."""

    settings: FetchSettings
    run_id: str
    landing: T.StructType

    def read(self, partition: Request | None) -> Iterator[tuple]:
        if partition is None:  # what Spark reads where there are no partitions
            return
        requested, landed, status, body = request_answer(self.settings, partition.params)
        key = hashlib.blake2b(f"{self.run_id} {partition.params} {requested}".encode(), digest_size=8).digest()
        row = {**partition.asked, "response_id": int.from_bytes(key, signed=True), "run_id": self.run_id,
               "requested_at": requested, "landed_at": landed, "http_status": status, "body": body}
        yield tuple(row[name] for name in self.landing.names)


def feed_requests(first: dt.date, last: dt.date) -> list[Request]:
    """Windows of a week from ``first`` to ``last``; the last one may be shorter."""
    starts = [first + dt.timedelta(days=n) for n in range(0, (last - first).days + 1, FULL_WINDOW_DAYS)]
    windows = [(start, min(start + dt.timedelta(days=FULL_WINDOW_DAYS - 1), last)) for start in starts]
    return [Request({"start_date": a.isoformat(), "end_date": b.isoformat()}, {"window_start": a, "window_end": b}) for a, b in windows]


class BatchReader(DataSourceReader):
    def __init__(self, requester: Requester, requests: list[Request]):
        self.requester, self.requests = requester, requests

    def partitions(self) -> list[Request]:
        return self.requests

    def read(self, partition: Request | None) -> Iterator[tuple]:
        return self.requester.read(partition)


class FeedStreamReader(DataSourceStreamReader):
    """Offsets name the next day to ask for."""

    def __init__(self, requester: Requester, first: dt.date, last: Callable[[], dt.date]):
        self.requester, self.first, self.last = requester, first, last

    def initialOffset(self) -> dict:
        return {"next_day": self.first.isoformat()}

    def latestOffset(self) -> dict:
        return {"next_day": max(self.first, self.last() + dt.timedelta(days=1)).isoformat()}

    def partitions(self, start: dict, end: dict) -> list[Request]:
        first, after = (dt.date.fromisoformat(offset["next_day"]) for offset in (start, end))
        return feed_requests(first, after - dt.timedelta(days=1))

    def read(self, partition: Request | None) -> Iterator[tuple]:
        return self.requester.read(partition)


def utc_today() -> dt.date:
    return utc_now().date()


def feed_source(settings: FetchSettings, run_id: str, today: Callable[[], dt.date] = utc_today) -> type[DataSource]:
    """The source ``neo_feed``; options ``start_date`` (default: the whole history) and ``end_date`` (default: today)."""
    requester = Requester(settings, run_id, schemas.FEED_RESPONSES)

    class FeedSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "neo_feed"

        def schema(self) -> T.StructType:
            return requester.landing

        def first(self) -> dt.date:
            return dt.date.fromisoformat(self.options.get("start_date", HISTORY_START.isoformat()))

        def last(self) -> dt.date:
            return dt.date.fromisoformat(self.options["end_date"]) if "end_date" in self.options else today()

        def reader(self, schema: T.StructType) -> DataSourceReader:
            return BatchReader(requester, feed_requests(self.first(), self.last()))

        def streamReader(self, schema: T.StructType) -> DataSourceStreamReader:
            return FeedStreamReader(requester, self.first(), self.last)

    return FeedSource


def catalogue_source(settings: FetchSettings, run_id: str, page_size: int = 100) -> type[DataSource]:
    """The source ``neo_browse``; options ``first_page`` (default 0) and ``pages``, how many to ask for (default 3)."""
    url = BROWSE_URL if settings.url == FetchSettings.url else settings.url
    requester = Requester(replace(settings, url=url), run_id, schemas.BROWSE_RESPONSES)

    class CatalogueSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "neo_browse"

        def schema(self) -> T.StructType:
            return requester.landing

        def reader(self, schema: T.StructType) -> DataSourceReader:
            first, n = int(self.options.get("first_page", 0)), int(self.options.get("pages", 3))
            return BatchReader(requester, [Request({"page": page, "size": page_size}, {"page_requested": page, "page_size": page_size})
                                           for page in range(first, first + n)])

    return CatalogueSource
