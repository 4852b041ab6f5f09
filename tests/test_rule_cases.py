"""Hand-derived cases of the lead rules on small tables built by the test."""

import datetime
import json
import tempfile

import pyspark.sql.functions as F
import pytest

from conftest import data_dir
from leadmill.functions import text as T
from leadmill.plans import dashboard as D, import_jobs as IJ, intake_jobs as J, lifecycle_jobs as LJ

NOW = datetime.datetime(2026, 5, 1, 9, 0, 0)

# Client profiles invented for the tests: category, city, service area, budget range, category terms, services, keywords, negative words.
CLIENTS = [
    ("Piano tuner", "Halifax", "Halifax, Dartmouth", 100, 900, "piano tuner; organ service", "tuning, new strings", "piano, recital", "lessons"),
    ("Bee removal", "Regina", "Regina, Moose Jaw", 50, 400, "bee removal, wasp control", "hive relocation", "swarm, hive", "honey sale"),
    ("Ice rink upkeep", "Quebec City", "Quebec City, Levis", 2000, 40000, "ice rink upkeep", "resurfacing", "arena, skating", "tickets"),
]


def client_rows():
    return [dict(id=i, name=f"Client {i}", category=c, city=city, service_area=area, min_budget=lo, max_budget=hi,
                 contact_email=f"c{i}@example.test", service_categories=sc, services=sv, keywords=kw,
                 negative_keywords=neg, status="active", created_at=NOW)
            for i, (c, city, area, lo, hi, sc, sv, kw, neg) in enumerate(CLIENTS, 1)]


def build_folder(spark, tables: dict) -> str:
    """Write the given rows as a folder of tables, using the stored tables' schemas."""
    folder = tempfile.mkdtemp(prefix="leadmill-cases-")
    template = data_dir("sf0.001")
    for name in ("app_users", "client_profiles", "intake_payloads", "csv_uploads", "feed_documents", "leads",
                 "follow_up_tasks", "lead_commands", "review_submissions", "lead_events", "audit_logs",
                 "automation_runs"):
        schema = spark.read.parquet(f"{template}/{name}.parquet").schema
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def payload(seq, channel="api", **body):
    return dict(seq=seq, received_at=NOW, channel=channel, actor="tester", body=json.dumps(body))


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_priority_and_text_signals(spark):
    assert [one(spark, T.classify_priority(F.lit(u), F.lit(f))) for u, f in ((9, 8), (6, 6), (4, 3))] == \
        ["High", "Medium", "Low"]
    for ctx, u, i in (("needle", 7, "Active buying research"), ("seeking help", 5, "Active buying research"),
                      ("urgent quote", 10, "Quote request")):
        assert one(spark, T.urgency_score(F.lit(ctx))) == u
        assert one(spark, T.detect_intent(F.lit(ctx))) == i
    assert one(spark, T.spam_probability(F.lit("crypto crypto"))) == 25
    assert one(spark, T.spam_probability(F.lit("free money crypto work from home buy followers"))) == 95
    assert one(spark, T.infer_category(F.lit("kitchen repair"))) == "Custom cabinetry"
    assert one(spark, T.infer_city(F.lit("Markham or Toronto"))) == "Toronto"


@pytest.mark.parametrize("text,value", [("$9,000", 1000), ("$12,500", 500), ("$125,000", 125000),
                                        ("$1,250,000", 250000), ("$15000 in 2026", 15000),
                                        ("call 416-555-0199", 555), ("1234567", 1000)])
def test_amounts(spark, text, value):
    assert one(spark, T.infer_value(F.lit(text))) == value


def test_review_sentiment(spark):
    assert one(spark, T.review_sentiment(F.lit(5), F.lit("nice badge"))) == "negative"
    assert one(spark, T.review_sentiment(F.lit(3), F.lit("fine"))) == "neutral"
    assert one(spark, T.review_sentiment(F.lit(4), F.lit("Slowly but well"))) == "negative"


@pytest.fixture(scope="module")
def cases(spark):
    leads = [
        payload(1, category="Masonry", city="Ottawa", budget=999999, context="hello"),
        payload(2, category="Masonry", city="Ottawa", budget=999999, context="urgent"),
        payload(3, category="Masonry", city="Ottawa", budget=300, context="hello"),
        payload(4, category="Masonry", city="Dart", budget=999999, context="hello"),
        payload(5, category="Piano tuner", city="Halifax", budget=300, context="lessons"),
        payload(6, category="Masonry", city="Ottawa", budget=999999, context="resurfacing"),
        payload(7, category="Ice rink upkeep", city="Levis", budget=9000, context="Our arena needs fresh boards today"),
        payload(8, category="Bee removal", city="Regina", budget=200, context="A swarm hangs in the apple tree"),
        payload(9, budget="x"), payload(10, category="A", budget=-5, context="c"),
        payload(11, category="A", city="B", context="c", budget=""),
        payload(12, category="A", city="B", context="c", budget=" 2_000 "),
        payload(13, category="A", city="B", context="c", budget=12.9),
        payload(14, category="A", city="B", context="c", budget=True),
        payload(15, category="A", city="B", context="c", budget="12.5"),
        dict(seq=16, received_at=NOW, channel="api", actor="tester", body='{"category": "A"'),
        payload(17, category="a", city="b", context="C", budget=1000),
        payload(18, channel="form", category="A", city="B", context="c", budget=1000),
        payload(19, category="A", city="B", context="c", budget=1000),
        payload(19, category="A", city="B", context="c", budget=1000),
    ]
    return build_folder(spark, {"client_profiles": client_rows(), "intake_payloads": leads})


def test_matching_edge_cases(spark, cases):
    s = {r["seq"]: r for r in J.score_leads(spark, cases).collect()}
    assert (s[1]["matched_client_id"], s[1]["client_fit"], s[1]["match_score"], s[1]["priority"]) == (None, 3, 30, "Low")
    assert (s[2]["matched_client_id"], s[2]["priority"]) == (None, "Medium")
    assert (s[3]["matched_client_id"], s[3]["client_fit"], s[3]["priority"]) == (1, 5, "Low")
    assert (s[4]["matched_client_id"], s[4]["client_fit"], s[4]["priority"]) == (1, 6, "Medium")
    assert (s[5]["matched_client_id"], s[5]["client_fit"]) == (1, 8)
    assert (s[6]["matched_client_id"], s[6]["client_fit"]) == (3, 7)
    assert s[6]["match_reasons"] == ["No negative keywords were detected."]
    assert (s[7]["matched_client_id"], s[7]["client_fit"], s[7]["urgency"], s[7]["priority"],
            s[7]["detected_intent"]) == (3, 10, 10, "High", "Urgent service need")
    assert (s[8]["matched_client_id"], s[8]["client_fit"], s[8]["urgency"], s[8]["priority"]) == (2, 10, 5, "Medium")


def test_numbers_in_text_fields_and_text_after_the_object(spark):
    body = lambda seq, text: dict(seq=seq, received_at=NOW, channel="api", actor="tester", body=text)
    folder = build_folder(spark, {"intake_payloads": [
        body(1, '{"category": 1.50, "city": 1e3, "context": 100.0, "contact": "1.50", "budget": 1}'),
        body(2, '{"category": "a"}{"city": "b"}'), body(3, '{"category": "a"}, {"city": "b"}'), body(4, ' {"category": "a"} \n')]})
    n = {r["seq"]: r for r in J.normalize_leads(spark, folder).collect()}
    assert [n[1][c] for c in ("category", "city", "context", "contact_info")] == ["1.50", "1e3", "100.0", "1.50"]
    assert set(n) == {1, 4}


def test_long_cells_and_unknown_users(spark):
    lead = dict(id=1, status="New", owner="Unassigned", priority="High", category="c", city="x", context="t", budget=1, created_at=NOW)
    user = dict(id=1, email="a@b.test", name="Ann", role="agent", active=True, created_at=NOW)
    upload = dict(upload_id=1, file_name="a.csv", actor="t", uploaded_at=NOW, content="source,category,city,context,budget\nw,c,x," + "y" * 200_000 + ",1\n")
    folder = build_folder(spark, {"leads": [lead], "app_users": [user], "csv_uploads": [upload]})
    assert IJ.import_summary(spark, folder).first()["created_count"] == 1
    assert D.lead_feed(spark, folder, user_id=1).count() == 1
    assert D.lead_feed(spark, folder, user_id=-999).count() == 0


def test_agents_export_tasks_only(spark):
    from leadmill.plans.exports import check_export

    user = lambda i, name, role: dict(id=i, email=f"{i}@b.test", name=name, role=role, active=True, created_at=NOW)
    folder = build_folder(spark, {"app_users": [user(1, "Ann", "agent"), user(2, "Max", "manager"), user(3, "Kim", "agent"), user(4, "Kim", "admin")]})
    for actor, kind in (("Ann", "tasks"), ("Max", "leads"), ("Kim", "leads"), ("System", "leads")):
        check_export(spark, folder, actor, kind)
    with pytest.raises(PermissionError):
        check_export(spark, folder, "Ann", "leads")


def test_validation_and_budgets(spark, cases):
    v = {r["seq"]: r["error"] for r in J.validate_leads(spark, cases).collect()}
    assert v[9] == "Budget must be a whole number"
    assert v[10] == "City is required"
    assert v[16] == "Malformed payload"
    assert v[15] == "Budget must be a whole number"
    b = {r["seq"]: r["budget"] for r in J.normalize_leads(spark, cases).collect()}
    assert (b[11], b[12], b[13], b[14]) == (0, 2000, 12, 1)
    assert 16 not in b


def test_intake_dedup_modes(spark, cases):
    out = {r["seq"]: r for r in J.json_lead_intake(spark, cases).collect()}
    assert out[17]["outcome"] == "created"
    assert out[18]["outcome"] == "created" and out[18]["duplicate_probability"] == 92
    assert out[19]["outcome"] == "duplicate"
    assert out[19]["error"] == f"Duplicate lead matches existing lead #{out[18]['lead_id']}"
    assert out[1]["status"] == "New" and out[2]["status"] == "Qualified"
    ids = [out[s]["lead_id"] for s in sorted(out) if out[s]["lead_id"] is not None]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)
    assert len([r for r in J.json_lead_intake(spark, cases).collect() if r["seq"] == 19]) == 1


def test_conversion_rate(spark):
    rows = [dict(id=i, status="Converted" if i == 1 else "New", category="c", city="x") for i in range(1, 17)]
    folder = build_folder(spark, {"leads": rows})
    assert D.conversion_rate(spark, folder).first()["conversion_rate"] == 6.2
    empty = build_folder(spark, {})
    r = D.conversion_rate(spark, empty).first()
    assert (r["converted"], r["total"], r["conversion_rate"]) == (0, 0, 0.0)
    assert D.lead_kpis(spark, empty).first()["estimated_opportunity_value"] == 0


def test_approve_after_converted_and_assign_around_close(spark):
    lead = dict(id=1, status="New", notes="", owner="Unassigned", outreach_status="Needs approval",
                workflow_state="Ready for approval", next_action="n", attachment_name="", attachment_path="",
                attachment_type="", category="c", city="x", context="t", budget=1, created_at=NOW, updated_at=NOW)
    task = dict(id=2, lead_id=1, due_date="2026-05-02", task="t", owner="Unassigned", status="Open", created_at=NOW)
    cmd = lambda seq, op, target, **kw: dict(seq=seq, issued_at=NOW, actor="tester", op=op, target_id=target, **kw)
    commands = [cmd(1, "status", 1, status="Converted", note=" first "), cmd(2, "approve", 1),
                cmd(3, "assign", 1, owner="A"), cmd(4, "close", 2), cmd(5, "assign", 1, owner="B"),
                cmd(6, "schedule", 2, due_date="2026-08-20"), cmd(7, "attach", 1, file_name="brief.pdf"),
                cmd(8, "status", 1, status="Lost"), cmd(9, "reopen", 1), cmd(10, "close", 99)]
    folder = build_folder(spark, {"leads": [lead], "follow_up_tasks": [task], "lead_commands": commands})
    s = LJ.apply_status(spark, folder).first()
    assert (s["status"], s["notes"], s["status_changes"]) == ("Contacted", "first", 1)
    a = LJ.apply_assignment(spark, folder).first()
    assert (a["lead_owner"], a["task_owner"]) == ("B", "A")
    assert LJ.reschedule_tasks(spark, folder).first()["due_date"] == "2026-08-20"
    ev = {r["seq"]: r["note"] for r in LJ.lifecycle_events(spark, folder).collect()}
    assert "rescheduled" in ev[6] and 10 not in ev
    assert LJ.lead_command_apply(spark, folder).first()["attachment_name"] == "brief.pdf"
    rejects = {r["seq"]: r["reason"] for r in LJ.command_rejects(spark, folder).collect()}
    assert rejects == {8: "Unsupported lead status", 9: "Unsupported command"}
    audit = {r["seq"] for r in LJ.lifecycle_audit(spark, folder).collect()}
    assert 10 in audit


def test_feed_and_csv_cases(spark):
    # Made-up feed and CSV texts for the test.
    items = "".join(f"<item><title>Guard {i}</title></item>" for i in range(12))
    feeds = [dict(fetch_id=1, feed_url="https://feed.test/rss", fetched_at=NOW,
                  xml=f"<rss><channel>{items}</channel></rss>"),
             dict(fetch_id=2, feed_url="https://feed.test/bad", fetched_at=NOW, xml="<rss><channel><item>"),
             dict(fetch_id=3, feed_url="https://feed.test/one", fetched_at=NOW,
                  xml="<rss><channel><item><title>Guard</title></item></channel></rss>")]
    csv_text = ("source,category,city,context,budget\nweb,Security company,Brampton,Warehouse needs guards,7000\n"
                "web,Security company,Brampton,Warehouse needs guards,7000\n")
    uploads = [dict(upload_id=1, file_name="a.csv", actor="tester", uploaded_at=NOW, content=csv_text),
               dict(upload_id=2, file_name="b.csv", actor="tester", uploaded_at=NOW, content="name\nx\n")]
    folder = build_folder(spark, {"client_profiles": client_rows(), "feed_documents": feeds, "csv_uploads": uploads})
    fi = {(r["fetch_id"], r["item_no"]): r for r in IJ.feed_items(spark, folder).collect()}
    assert fi[(3, 1)]["context"] == "Guard. Guard"
    summary = {r["fetch_id"]: r for r in IJ.feed_summary(spark, folder).collect()}
    assert summary[1]["processed"] == 10 and 2 not in summary
    bad = [r for r in IJ.feed_lead_discovery(spark, folder).collect() if r["fetch_id"] == 2]
    assert [(r["item_no"], r["error"]) for r in bad] == [(0, "Malformed feed")]
    b = {r["upload_id"]: r for r in IJ.import_summary(spark, folder).collect()}
    assert (b[1]["created_count"], b[1]["duplicate_count"], b[1]["status"]) == (1, 1, "Completed")
    assert (b[2]["total_rows"], b[2]["error_count"], b[2]["status"]) == (0, 1, "Completed with errors")
