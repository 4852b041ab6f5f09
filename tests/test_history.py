"""Histories from the command log against plain loops over the same commands."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from leadmill.operators import history
from leadmill.plans import history_jobs as H
from leadmill.sources.tables import Catalog


@pytest.fixture(scope="module", params=["root", "odd_root"])
def folder(request):
    return request.getfixturevalue(request.param)


def requests(leads):
    """Earlier requests of each lead by looking through all leads of its contact."""
    groups, found = defaultdict(list), {}
    for r in leads:
        if contact := (r.contact_info or "").strip().lower():
            groups[contact, r.category.lower()].append(r)
    for own in groups.values():
        own.sort(key=lambda r: (r.created_at, r.id))
        for i, r in enumerate(own):
            before = [x for x in own[:i] if r.created_at - x.created_at <= timedelta(days=30)]
            if before:
                last = before[-1]
                found[r.id] = (len(before), last.id, last.status, last.owner, pytest.approx((r.created_at - last.created_at) / timedelta(hours=1)))
    return found


def test_repeat_requests(spark, folder):
    assert {r.lead_id: tuple(r)[1:] for r in H.repeat_requests(spark, folder).collect()} == requests(Catalog(spark, folder).leads.collect())


def test_repeat_requests_of_one_busy_contact(spark):
    start = datetime(2026, 1, 1)
    # Made-up leads: many at the same moment, some exactly 30 days apart, one just beyond.
    times = [start] * 40 + [start + timedelta(days=30)] * 3 + [start + timedelta(days=30, microseconds=1)] + [start + timedelta(hours=i * 7) for i in range(200)]
    rows = [(i * 7919 % 1000, " Ann@X ", "Guard", t, "New", f"o{i}") for i, t in enumerate(times)]
    leads = spark.createDataFrame(rows, "id long, contact_info string, category string, created_at timestamp_ntz, status string, owner string")
    assert {r.lead_id: tuple(r)[1:] for r in history.earlier_requests(leads).collect()} == requests(leads.collect())
