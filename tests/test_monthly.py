"""Monthly reports and word yields against plain loops over the tables."""

import re
from datetime import date, datetime

import pytest
from leadmill.plans import history_jobs


def first_day(at) -> date:
    return date(at.year, at.month, 1)


@pytest.fixture(params=["root", "odd_root"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_status_written_before_creation_and_after_the_last_month(spark):
    # Made-up leads: one has a command from before it was created, the other one from after the last month.
    leads = spark.createDataFrame([(1, datetime(2026, 3, 5), "New", 10), (2, datetime(2026, 1, 31, 23), "New", 5)], "id long, created_at timestamp_ntz, status string, budget long")
    commands = spark.createDataFrame([(7, 1, "approve", None, datetime(2026, 1, 1)), (9, 2, "status", "Not Fit", datetime(2026, 4, 1)), (8, 2, "status", "Qualified", datetime(2026, 3, 31))],
                                     "seq long, target_id long, op string, status string, issued_at timestamp_ntz")
    found = {tuple(r) for r in history_jobs.history.month_end_counts(leads, commands).collect()}
    assert found == {(date(2026, 1, 1), "New", 1, 5), (date(2026, 2, 1), "New", 1, 5), (date(2026, 3, 1), "Contacted", 1, 10), (date(2026, 3, 1), "Qualified", 1, 5)}
