"""Runs that write their outputs: all sources share one store, and repeated or broken runs add nothing."""

import tempfile

import pytest

from leadmill.plans import lifecycle_jobs as LJ
from leadmill.plans.lead_store import LeadStore, route_high_priority, take_all
from leadmill.streaming.common import read_batches


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def take_all_counts(store):
    return [take().count() for take in (store.take_payloads, store.take_uploads, store.take_feeds)]


def test_all_sources_share_one_store(spark, root):
    store = LeadStore(spark, root, tempfile.mkdtemp(prefix="leadmill-store-"))
    outcomes = take_all(store).cache()
    created = outcomes.where("outcome = 'created'")
    stored = store.cat.leads.count()
    leads = store.leads().cache()
    assert leads.count() == stored + created.count() == leads.select("id").distinct().count()
    assert created.join(leads, created.lead_id == leads.id).count() == created.count()
    assert {r.origin for r in created.select("origin").distinct().collect()} >= {"json", "csv"}
    # Duplicates name a lead that exists, also one of another source.
    assert outcomes.where("outcome = 'duplicate'").join(leads, outcomes.existing_lead_id == leads.id, "left_anti").count() == 0
    assert take_all_counts(store) == [0, 0, 0]
    assert store.leads().count() == leads.count()


def test_commands_reach_created_leads(spark, root):
    store = LeadStore(spark, root, tempfile.mkdtemp(prefix="leadmill-store-"))
    store.apply_commands()
    expected = LJ.lead_command_apply(spark, root)
    assert same(store.leads().select(*expected.columns), expected)
    assert store.leads().columns == store.cat.leads.columns and store.tasks().columns == store.cat.follow_up_tasks.columns
    assert same(store.tasks().select("id", "status"), LJ.close_tasks(spark, root).select("id", "status"))
    assert same(store.read("attachments").select("seq", "is_current"), LJ.apply_attachments(spark, root).select("seq", "is_current"))
    assert same(store.read("approval_notices"), LJ.approval_outbox(spark, root))
    outcomes = store.take_payloads()
    urgent = {r.lead_id for r in outcomes.where("outcome = 'created' and priority = 'High'").collect()}
    route_high_priority(store, outcomes)
    routed = store.leads().where("owner = 'Duty desk'").collect()
    assert urgent and {r.id for r in routed} == urgent and {r.status for r in routed} == {"Contacted"}
    tasks = store.tasks().cache()
    assert tasks.count() == tasks.select("id").distinct().count()
    # Stored tasks may name a lead that didn't exist until now.
    assert {r.lead_id for r in tasks.where("owner = 'Duty desk'").collect()} == urgent
    before = store.leads()
    store.apply_commands()
    assert same(store.leads(), before)


def test_a_run_that_stops_half_way_adds_nothing(spark, root, monkeypatch):
    store = LeadStore(spark, root, tempfile.mkdtemp(prefix="leadmill-store-"))
    finish = store.finish

    def stop(tables):
        tables["leads"].write.parquet(f"{store.folder}/leads/stopped")
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(store, "finish", stop)
    with pytest.raises(RuntimeError):
        store.take_payloads()
    assert store.leads().count() == store.cat.leads.count()
    monkeypatch.setattr(store, "finish", finish)
    created = store.take_payloads().where("outcome = 'created'").count()
    assert store.leads().count() == store.cat.leads.count() + created


def test_profile_user_review_loads_are_idempotent(spark, root):
    from leadmill.plans.store import run_client_profile_load, run_review_response_load, run_user_account_load

    store = tempfile.mkdtemp(prefix="leadmill-store-")
    at = "2026-07-01 00:00:00"
    for run in (run_client_profile_load, run_user_account_load, run_review_response_load):
        first = run(spark, root, store, at).count()
        assert first > 0
        assert run(spark, root, store, at).count() == 0
    assert (read_batches(spark, store, "client_audit", "id bigint").count()
            == read_batches(spark, store, "clients", "id bigint").count())
    emails = read_batches(spark, store, "users", "email string").select("email")
    assert emails.count() == emails.distinct().count()


def test_exports_round_trip(spark, root):
    import csv
    import glob

    from leadmill.plans.exports import lead_csv_export
    from leadmill.plans.store import run_exports

    out = tempfile.mkdtemp(prefix="leadmill-export-")
    run_exports(spark, root, out, "tester", "2026-07-01 00:00:00")
    files = glob.glob(f"{out}/leads_csv/*.csv")
    assert len(files) == 1
    with open(files[0], newline="", encoding="utf-8") as f:
        rows = list(csv.DictReader(f))
    want = lead_csv_export(spark, root).orderBy("position").collect()
    assert len(rows) == len(want)
    for r, w in zip(rows, want):
        for c in ("id", "context", "notes", "match_reasons", "outreach_draft", "client_name", "owner"):
            assert r[c] == str(w[c]), (c, r[c], w[c])
    assert spark.read.parquet(f"{out}/export_audit").count() == 2


def test_large_exports_are_written_in_parts(spark, root):
    import csv
    import glob

    from leadmill.plans.exports import task_csv_export, write_export

    out = tempfile.mkdtemp(prefix="leadmill-export-")
    tasks = task_csv_export(spark, root)
    want = [str(r.id) for r in tasks.orderBy("position").collect()]
    size = len(want) // 3 + 1
    write_export(tasks, f"{out}/tasks", part_rows=size)
    parts = []
    for name in sorted(glob.glob(f"{out}/tasks/*.csv")):
        with open(name, newline="", encoding="utf-8") as f:
            parts.append([r["id"] for r in csv.DictReader(f)])
    assert parts == [want[:size], want[size:2 * size], want[2 * size:]]


def test_empty_export_keeps_header(spark, root):
    import glob
    from leadmill.plans.exports import task_csv_export, write_export

    out = tempfile.mkdtemp(prefix="leadmill-export-")
    write_export(task_csv_export(spark, root).where("id < 0"), f"{out}/tasks")
    files = glob.glob(f"{out}/tasks/*.csv")
    assert files and open(files[0]).read().startswith("id,due_date,task,owner,status,context,client_name")
