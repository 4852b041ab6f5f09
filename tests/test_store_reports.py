"""Reports, exports and matching over a lead store, and commands of different origins."""

import tempfile

import pytest
from pyspark.sql import functions as F

from leadmill.plans import dashboard, exports, intake_jobs, lifecycle_jobs, store_jobs
from leadmill.plans.lead_store import LeadStore, route_high_priority
from leadmill.sources.tables import Catalog


@pytest.fixture(scope="module")
def store(spark, root):
    store = LeadStore(spark, root, tempfile.mkdtemp(prefix="leadmill-store-"))
    store.outcomes = store.take_payloads()
    return store


def test_reports_show_created_leads(spark, root, store):
    created = {r.lead_id for r in store.outcomes.where("outcome = 'created'").collect()}
    tables, stored = store.tables(), Catalog(spark, root)
    everything = created | {r.id for r in stored.leads.collect()}
    assert created and {r.id for r in dashboard.lead_feed(spark, tables).collect()} == everything
    assert {r.id for r in exports.lead_csv_export(spark, tables).collect()} == everything
    assert f"- Daily lead count: {len(everything)}" in {r.line for r in dashboard.daily_report(spark, tables).collect()}
    for table, each in (("lead_events", 5), ("audit_logs", 1), ("automation_runs", 6)):
        rows = getattr(tables, table).select("id")
        assert rows.count() == rows.distinct().count() >= getattr(stored, table).count() + each * len(created)
    assert dashboard.recent_audit(spark, tables).count() == 20


def test_routing_takes_no_seq_of_the_log(spark, root, store):
    route_high_priority(store, store.outcomes)
    log = store.cat.lead_commands
    last = log.agg(F.max("seq")).first()[0]
    leads = [r.id for r in store.cat.leads.select("id").orderBy("id").limit(1000).collect()]
    # Made-up commands that arrive next in the log.
    new = spark.createDataFrame([(last + 1 + i, lead, "assign", f"owner {i}") for i, lead in enumerate(leads)], "seq long, target_id long, op string, owner string")
    store.apply_commands(new.unionByName(log.limit(0), allowMissingColumns=True).withColumn("issued_at", F.lit("2026-12-31").cast("timestamp_ntz")).select(log.columns))
    owners = {r.id: r.owner for r in store.leads().collect()}
    assert [owners[lead] for lead in leads] == [f"owner {i}" for i in range(len(leads))]


def test_unknown_users_see_nothing(spark, root):
    assert dashboard.role_scope(spark, root, -999).count() == 0
    assert exports.task_csv_export(spark, root, -999).count() == 0 < exports.task_csv_export(spark, root).count()


def test_new_clients_get_free_leads_that_they_fit_better(spark, root):
    profiles = Catalog(spark, root).client_profiles
    dates = sorted(r.created_at for r in profiles.collect())
    cut = str(dates[len(dates) * 6 // 10])
    is_new = F.col("created_at") >= F.lit(cut).cast("timestamp_ntz")
    known, everyone = (Catalog(spark, root, client_profiles=p) for p in (profiles.where(~is_new), profiles))
    best = [{r.id: r for r in intake_jobs.lead_rescoring(spark, c).collect()} for c in (known, everyone)]
    free = {r.id for r in everyone.leads.where("outreach_status = 'Needs approval' and status not in ('Converted', 'Not Fit')").collect()}
    expected = {(i, best[0][i].matched_client_id, best[0][i].client_fit, best[1][i].matched_client_id, best[1][i].client_fit, best[1][i].priority)
                for i in free if best[0][i].matched_client_id != best[1][i].matched_client_id}
    assert expected and {tuple(r) for r in store_jobs.client_onboarding(spark, root, cut).collect()} == expected

    store = LeadStore(spark, known, tempfile.mkdtemp(prefix="leadmill-store-"))
    store.offer_to_new_clients(profiles.where(is_new))
    leads = {r.id: r for r in store.leads().collect()}
    assert all(leads[e[0]].matched_client_id == e[3] and leads[e[0]].client_fit == e[4] for e in expected)
    assert store.offer_to_new_clients(profiles.where(is_new)).count() == 0
    winners = {r.matched_client_id for r in store.take_payloads().where("outcome = 'created'").collect()}
    assert winners & {r.id for r in profiles.where(is_new).collect()}


def test_day_end_export(spark, root):
    rows = store_jobs.day_end_export(spark, root).collect()
    assert [r.position for r in sorted(rows, key=lambda r: r.position)] == list(range(1, len(rows) + 1))
    assert [r.priority for r in sorted(rows, key=lambda r: r.position)] == sorted(r.priority for r in rows)
    states = {r.id: (r.status, r.owner, r.outreach_status) for r in lifecycle_jobs.lead_command_apply(spark, root).collect()}
    assert {r.source_id: (r.status, r.owner, r.outreach_status) for r in rows if r.origin == "stored"} == states
    created = store_jobs.unified_lead_intake(spark, root).where("outcome = 'created'").collect()
    key = lambda r: (r.origin, r.source_id, r.item_no, r.category, r.city, r.priority)
    assert sorted(map(key, created)) == sorted(key(r) for r in rows if r.origin != "stored")
