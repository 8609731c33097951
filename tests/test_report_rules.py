"""Report jobs over landed answers against plain-Python readings."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from orbitload.plans import reports
from orbitload.plans.folder import TableFolder
from tests import brute

A, B = dt.date(2015, 9, 7), dt.date(2026, 6, 30)


def days(a, b):
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def usable_feed(rows):
    return [r for r in brute.distinct_by_id(rows) if not brute.feed_response_reason(r)[0]]


def usable_browse(rows):
    out = []
    for r in brute.distinct_by_id(rows):
        reason, doc = brute.browse_response_reason(r)
        if not reason:
            out.append((r, doc))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def collect(frame):
    return [tuple(r) for r in frame.collect()]


def test_approximate_reports_within_tolerance(spark, folder):
    t = TableFolder(spark, folder)
    staged = brute.rows(t.path("stg_neo_daily"))
    months = defaultdict(set)
    for r in staged:
        month = r["date"].replace(day=1)
        months[month]
        if r["id"] is not None:
            months[month].add(r["id"])
    got = dict(collect(reports.approx_distinct_bodies_monthly(spark, folder)))
    assert set(got) == set(months)
    for m, ids in months.items():
        assert abs(got[m] - len(ids)) <= 0.05 * len(ids)
    speeds = defaultdict(list)
    for r in staged:
        if r["orbiting_body"] is not None:
            speeds[r["orbiting_body"]].append(r["velocity_kph"])
    for body, p50, p90, p99 in collect(reports.approx_velocity_quantiles(spark, folder)):
        values = sorted(speeds[body])
        n = len(values)
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            rank = sum(1 for x in values if x <= v)
            exact = next(x for x in values if sum(1 for y in values if y <= x) >= q * n)
            assert abs(rank - q * n) <= 0.01 * n or abs(v - exact) <= 0.05 * abs(exact)
