"""Jobs that have reference SQL, compared with DuckDB over the same Parquet tables."""

import datetime
import math

import duckdb
import pytest

from leadmill.plans import dashboard as D, exports as E, lifecycle_jobs as LJ, profile_jobs as P
from leadmill.plans import insights as I, reference_sql as Q
from leadmill.sources.tables import TABLES

CASES = [
    (D.lead_kpis, D.LEAD_KPIS_SQL), (D.leads_by_category, D.LEADS_BY_CATEGORY_SQL),
    (D.leads_by_city, D.LEADS_BY_CITY_SQL), (D.status_summary, D.STATUS_SUMMARY_SQL),
    (D.conversion_rate, D.CONVERSION_RATE_SQL), (D.task_backlog, D.TASK_BACKLOG_SQL),
    (D.due_reminders, D.DUE_REMINDERS_SQL), (D.owner_workload, D.OWNER_WORKLOAD_SQL),
    (D.filter_leads, D.FILTER_LEADS_SQL), (D.recent_activity, D.RECENT_ACTIVITY_SQL),
    (D.recent_audit, D.RECENT_AUDIT_SQL), (P.review_sentiment, P.REVIEW_SENTIMENT_SQL),
    (P.duplicate_clusters, P.DUPLICATE_CLUSTERS_SQL),
    (D.leads_with_client, Q.LEADS_WITH_CLIENT_SQL), (D.tasks_with_context, Q.TASKS_WITH_CONTEXT_SQL),
    (D.lead_feed, Q.LEAD_FEED_SQL), (D.open_task_queue, Q.OPEN_TASK_QUEUE_SQL),
    (D.approval_queue, Q.APPROVAL_QUEUE_SQL), (P.review_queue, Q.REVIEW_QUEUE_SQL),
    (D.client_directory, Q.CLIENT_DIRECTORY_SQL), (D.user_directory, Q.USER_DIRECTORY_SQL),
    (D.metrics_snapshot, Q.METRICS_SNAPSHOT_SQL), (D.automation_status, Q.AUTOMATION_STATUS_SQL),
    (LJ.command_rejects, Q.COMMAND_REJECTS_SQL), (LJ.close_tasks, Q.CLOSE_TASKS_SQL),
    (LJ.reschedule_tasks, Q.RESCHEDULE_TASKS_SQL), (LJ.lifecycle_audit, Q.LIFECYCLE_AUDIT_SQL),
    (E.task_csv_export, Q.TASK_CSV_EXPORT_SQL),
    (I.lead_aging, I.LEAD_AGING_SQL), (I.client_review_summary, I.CLIENT_REVIEW_SUMMARY_SQL),
    (I.command_outcome_summary, I.COMMAND_OUTCOME_SUMMARY_SQL), (I.keyword_yield, I.KEYWORD_YIELD_SQL),
]


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_matches_duckdb(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got = job(spark, folder)
    cols = got.columns
    mine = sorted(tuple(norm(r[c]) for c in cols) for r in got.collect())
    con = duck(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    theirs = sorted(tuple(norm(dict(zip(names, row))[c]) for c in cols) for row in cur.fetchall())
    assert mine == theirs
