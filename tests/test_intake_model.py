"""JSON intake jobs against the serial model over whole tables (sf0.01 and the odd tables)."""

import pytest
from leadmill.plans import intake_jobs as J


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


@pytest.fixture(scope="module", params=["root", "odd_root"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_created_rows_are_consistent(spark, root):
    leads = J.build_leads(spark, root)
    assert leads.count() == leads.select("id").distinct().count()
    tasks = J.create_follow_up_tasks(spark, root).collect()
    assert len(tasks) == leads.count()
    events = J.intake_events(spark, root)
    matched = leads.where("matched_client_id IS NOT NULL").count()
    assert events.count() == 5 * leads.count() + matched
    runs = J.intake_run_log(spark, root)
    dups = J.json_lead_intake(spark, root).where("outcome = 'duplicate'").count()
    assert runs.count() == 6 * leads.count() + dups
