"""Dashboard views, headline metrics and scheduled checks over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadmill.functions import rules as R
from leadmill.functions.text import thousands
from leadmill.operators.ordering import priority_rank, top_k, with_position
from leadmill.operators.prepare import client_names, load_users, normalize_clients
from leadmill.sources.tables import Catalog, open_tables

DEFAULT_AS_OF = "2026-07-01"


def rate_one_decimal(part, whole) -> F.Column:
    """part / whole * 100 rounded half-even on the exact double to one decimal; 0.0 for an empty whole."""
    pct = (F.col(part).cast("double") / F.col(whole)) * 100
    return F.when(F.col(whole) == 0, F.lit(0.0)).otherwise(
        F.regexp_replace(F.format_number(pct, 1), ",", "").cast("double"))


def _lead_and_task_facts(leads: DataFrame, tasks: DataFrame) -> DataFrame:
    """Leads and tasks in one narrow frame, so every headline count is one aggregate."""
    lead_part = leads.select(
        F.lit(True).alias("_is_lead"), "status", "matched_client_id", "outreach_status", "priority", "budget",
        F.lit(None).cast("string").alias("task_status"))
    task_part = tasks.select(
        F.lit(False).alias("_is_lead"), F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("bigint").alias("matched_client_id"), F.lit(None).cast("string").alias("outreach_status"),
        F.lit(None).cast("string").alias("priority"), F.lit(None).cast("bigint").alias("budget"),
        F.col("status").alias("task_status"))
    return lead_part.unionByName(task_part)


def kpi_aggregates() -> list[F.Column]:
    is_lead = F.col("_is_lead")
    return [
        F.count_if(is_lead).alias("lead_count"),
        F.count_if(is_lead & F.col("status").isin(*R.QUALIFIED_STATUSES)).alias("qualified_count"),
        F.count_if(is_lead & F.col("matched_client_id").isNotNull() & (F.col("matched_client_id") != 0))
        .alias("client_matches"),
        F.count_if(is_lead & (F.col("outreach_status") == "Needs approval")).alias("ready_for_outreach"),
        F.count_if(is_lead & (F.col("priority") == "High")).alias("high_priority_leads"),
        F.count_if(~is_lead & ~F.col("task_status").eqNullSafe("Closed")).alias("follow_up_queue"),
        F.coalesce(F.sum("budget"), F.lit(0)).cast("bigint").alias("estimated_opportunity_value"),
        F.count_if(is_lead & (F.col("status") == "Converted")).alias("_converted"),
    ]


def _kpis(leads: DataFrame, tasks: DataFrame) -> DataFrame:
    return (_lead_and_task_facts(leads, tasks).agg(*kpi_aggregates())
            .withColumn("conversion_rate", rate_one_decimal("_converted", "lead_count")))


KPI_COLUMNS = ("lead_count", "qualified_count", "client_matches", "ready_for_outreach", "high_priority_leads",
               "follow_up_queue", "estimated_opportunity_value")


def lead_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Unscoped headline metrics over all stored leads and tasks."""
    cat = open_tables(spark, root)
    return _kpis(cat.leads, cat.follow_up_tasks).select(*KPI_COLUMNS)


LEAD_KPIS_SQL = """
SELECT (SELECT count(*) FROM leads) AS lead_count,
       (SELECT count(*) FROM leads WHERE status IN ('Qualified','Contacted','Follow-up','Converted')) AS qualified_count,
       (SELECT count(*) FROM leads WHERE matched_client_id IS NOT NULL AND matched_client_id <> 0) AS client_matches,
       (SELECT count(*) FROM leads WHERE outreach_status = 'Needs approval') AS ready_for_outreach,
       (SELECT count(*) FROM leads WHERE priority = 'High') AS high_priority_leads,
       (SELECT count(*) FROM follow_up_tasks WHERE status IS DISTINCT FROM 'Closed') AS follow_up_queue,
       (SELECT CAST(coalesce(sum(budget), 0) AS BIGINT) FROM leads) AS estimated_opportunity_value
"""


def leads_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Lead count per exact category, with the lowest lead id of each."""
    return open_tables(spark, root).leads.groupBy("category").agg(
        F.count("*").alias("lead_count"), F.min("id").alias("first_id"))


LEADS_BY_CATEGORY_SQL = "SELECT category, count(*) AS lead_count, min(id) AS first_id FROM leads GROUP BY category"


def leads_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Lead count per exact city."""
    return open_tables(spark, root).leads.groupBy("city").agg(F.count("*").alias("lead_count"))


LEADS_BY_CITY_SQL = "SELECT city, count(*) AS lead_count FROM leads GROUP BY city"


def status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lead count per status that occurs, including non-standard ones."""
    return open_tables(spark, root).leads.groupBy("status").agg(
        F.count("*").alias("lead_count"), F.min("id").alias("first_id"))


STATUS_SUMMARY_SQL = "SELECT status, count(*) AS lead_count, min(id) AS first_id FROM leads GROUP BY status"


def conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    """Converted leads as a percentage of all leads, one decimal."""
    agg = open_tables(spark, root).leads.agg(
        F.count_if(F.col("status") == "Converted").alias("converted"), F.count("*").alias("total"))
    return agg.withColumn("conversion_rate", rate_one_decimal("converted", "total"))


CONVERSION_RATE_SQL = """
SELECT converted, total,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST(printf('%.1f', converted * 100.0 / total) AS DOUBLE) END AS conversion_rate
FROM (SELECT count(*) FILTER (WHERE status = 'Converted') AS converted, count(*) AS total FROM leads)
"""


def metrics_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The four public health metrics as (metric, value) rows."""
    cat = open_tables(spark, root)
    k = _kpis(cat.leads, cat.follow_up_tasks)
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value")) for m, c in (
        ("total_leads", "lead_count"), ("high_priority", "high_priority_leads"),
        ("follow_up_queue", "follow_up_queue"), ("conversion_rate", "conversion_rate"))])
    return k.select(F.inline(pairs))


def task_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Open follow-up tasks, alone and beside the lead count."""
    cat = open_tables(spark, root)
    k = _kpis(cat.leads, cat.follow_up_tasks)
    return k.select(
        F.col("follow_up_queue").alias("open_tasks"), "lead_count",
        F.concat(F.col("follow_up_queue"), F.lit(" open follow-up tasks queued")).alias("queue_line"),
        F.concat(F.col("lead_count"), F.lit(" leads, "), F.col("follow_up_queue"), F.lit(" open tasks"))
        .alias("report_line"))


TASK_BACKLOG_SQL = """
SELECT open_tasks, lead_count, open_tasks || ' open follow-up tasks queued' AS queue_line,
       lead_count || ' leads, ' || open_tasks || ' open tasks' AS report_line
FROM (SELECT (SELECT count(*) FROM follow_up_tasks WHERE status IS DISTINCT FROM 'Closed') AS open_tasks,
             (SELECT count(*) FROM leads) AS lead_count)
"""


def _cutoff(as_of: str) -> F.Column:
    return F.date_format(F.date_add(F.lit(as_of).cast("date"), 1), "yyyy-MM-dd")


def due_reminders(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open tasks due by the day after ``as_of`` (text order, overdue included)."""
    tasks = open_tables(spark, root).follow_up_tasks
    cutoff = _cutoff(as_of)
    agg = tasks.agg(F.count_if(~F.col("status").eqNullSafe("Closed") & (F.col("due_date") <= cutoff))
                    .alias("due_count"))
    return agg.select(cutoff.alias("cutoff"), "due_count",
                      F.concat(F.col("due_count"), F.lit(" tasks due by "), cutoff).alias("line"))


DUE_REMINDERS_SQL = """
SELECT '2026-07-02' AS cutoff, count(*) AS due_count, count(*) || ' tasks due by 2026-07-02' AS line
FROM follow_up_tasks WHERE status IS DISTINCT FROM 'Closed' AND due_date <= '2026-07-02'
"""


def owner_workload(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per exact owner: leads, qualified, converted, open tasks and overdue tasks (one aggregate)."""
    cat = open_tables(spark, root)
    lead_part = cat.leads.select("owner", F.lit(1).alias("_l"),
                                 F.col("status").isin(*R.QUALIFIED_STATUSES).cast("int").alias("_q"),
                                 (F.col("status") == "Converted").cast("int").alias("_c"),
                                 F.lit(0).alias("_open"), F.lit(0).alias("_over"))
    is_open = ~F.col("status").eqNullSafe("Closed")
    task_part = cat.follow_up_tasks.select(
        "owner", F.lit(0).alias("_l"), F.lit(0).alias("_q"), F.lit(0).alias("_c"), is_open.cast("int").alias("_open"),
        (is_open & (F.col("due_date") != "") & (F.col("due_date") < F.lit(as_of))).cast("int").alias("_over"))
    return (lead_part.unionByName(task_part).groupBy("owner")
            .agg(*[F.sum(c).cast("bigint").alias(n) for c, n in (
                ("_l", "leads"), ("_q", "qualified"), ("_c", "converted"), ("_open", "open_tasks"),
                ("_over", "overdue_tasks"))]))


OWNER_WORKLOAD_SQL = """
WITH l AS (SELECT owner, count(*) AS leads,
                  count(*) FILTER (WHERE status IN ('Qualified','Contacted','Follow-up','Converted')) AS qualified,
                  count(*) FILTER (WHERE status = 'Converted') AS converted FROM leads GROUP BY owner),
     t AS (SELECT owner, count(*) FILTER (WHERE status IS DISTINCT FROM 'Closed') AS open_tasks,
                  count(*) FILTER (WHERE status IS DISTINCT FROM 'Closed' AND due_date <> '' AND due_date < '2026-07-01')
                  AS overdue_tasks FROM follow_up_tasks GROUP BY owner)
SELECT coalesce(l.owner, t.owner) AS owner, coalesce(leads, 0) AS leads, coalesce(qualified, 0) AS qualified,
       coalesce(converted, 0) AS converted, coalesce(open_tasks, 0) AS open_tasks,
       coalesce(overdue_tasks, 0) AS overdue_tasks
FROM l FULL OUTER JOIN t ON l.owner = t.owner
"""


def scheduled_job_status(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The three scheduled checks, one status line each."""
    backlog = task_backlog(spark, root)
    due = due_reminders(spark, root, as_of)
    jobs = backlog.select(F.lit(1).alias("position"), F.lit("scheduled_lead_check").alias("job"),
                          F.col("queue_line").alias("detail")).unionByName(
        backlog.select(F.lit(2).alias("position"), F.lit("daily_report").alias("job"),
                       F.col("report_line").alias("detail"))).unionByName(
        due.select(F.lit(3).alias("position"), F.lit("task_reminders").alias("job"), F.col("line").alias("detail")))
    return jobs.select(F.col("position").cast("int"), "job", F.lit("ready").alias("status"), "detail")


def automation_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest run of each of the six intake workflows, with defaults for those that never ran."""
    runs = open_tables(spark, root).automation_runs.where(F.col("workflow").isin(*R.WORKFLOWS))
    latest = runs.groupBy("workflow").agg(F.max_by(
        F.struct("status", "created_at", "records_processed", "detail"),
        F.struct("created_at", "id")).alias("_r"))
    board = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(w).alias("workflow")) for i, w in enumerate(R.WORKFLOWS)])))
    return (board.join(F.broadcast(latest), "workflow", "left")
            .select(F.col("position").cast("int"), "workflow",
                    F.coalesce("_r.status", F.lit("Active")).alias("status"),
                    F.coalesce(F.date_format("_r.created_at", "yyyy-MM-dd HH:mm:ss"), F.lit("Ready"))
                    .alias("last_execution"),
                    F.lit("On next intake event").alias("next_execution"),
                    F.coalesce("_r.records_processed", F.lit(0)).cast("bigint").alias("records_processed"),
                    F.coalesce("_r.detail", F.lit("Waiting for the next authorized intake.")).alias("detail")))


def leads_with_client(spark: SparkSession, root: str) -> DataFrame:
    """Every stored lead with its matched client's trimmed name and normalized contact email."""
    cat = open_tables(spark, root)
    names = client_names(cat.client_profiles)
    return (cat.leads.select("id", "matched_client_id")
            .join(names, F.col("matched_client_id") == F.col("client_id"), "left")
            .select("id", "matched_client_id", "client_name", "client_contact_email"))


def tasks_with_context(spark: SparkSession, root: str) -> DataFrame:
    """Every task with its lead's context and priority and its own client's name."""
    cat = open_tables(spark, root)
    return _tasks_context(cat).select("id", "lead_id", "context", "priority", "client_id", "client_name")


def _tasks_context(cat: Catalog, tasks: DataFrame | None = None) -> DataFrame:
    tasks = tasks if tasks is not None else cat.follow_up_tasks
    leads = cat.leads.select(F.col("id").alias("_lid"), "context", "priority")
    names = client_names(cat.client_profiles).select(F.col("client_id").alias("_cid"), "client_name")
    return (tasks.join(leads, F.col("lead_id") == F.col("_lid"), "left")
            .join(names, F.col("client_id") == F.col("_cid"), "left").drop("_lid", "_cid"))


def user_scope(spark: SparkSession, users: DataFrame, user_id: int | None) -> tuple[str | None, str | None]:
    """(role, name) of one operator, normalized; (None, None) without a user, ('', '') for an unknown one."""
    if user_id is None:
        return None, None
    row = load_users(users).where(F.col("id") == user_id).select("role", "name").first()
    return (row["role"], row["name"]) if row else ("", "")


def _sees_all(role: str | None) -> bool:
    return role is None or role in ("admin", "manager")


def scope_leads(leads: DataFrame, role: str | None, name: str | None) -> DataFrame:
    if role == "agent":
        return leads.where(F.col("owner").isin(name, "Unassigned"))
    return leads if _sees_all(role) else leads.where(F.lit(False))


def scope_tasks(tasks: DataFrame, role: str | None, name: str | None) -> DataFrame:
    if role == "agent":
        return tasks.where(F.col("owner") == name)
    return tasks if _sees_all(role) else tasks.where(F.lit(False))


def filter_leads_where(leads: DataFrame, client_id=None, city=None, category=None, priority=None,
                       status=None) -> DataFrame:
    """AND of the given exact filters; NULL or empty filters are ignored."""
    if client_id not in (None, ""):
        leads = leads.where(F.col("matched_client_id") == F.lit(int(client_id)))
    for c, v in (("city", city), ("category", category), ("priority", priority), ("status", status)):
        if v not in (None, ""):
            leads = leads.where(F.col(c) == F.lit(v))
    return leads


def filter_leads(spark: SparkSession, root: str, client_id=None, city="Toronto", category="",
                 priority="High", status="") -> DataFrame:
    """Stored leads matching the dashboard filters (defaults: Toronto, High priority)."""
    leads = open_tables(spark, root).leads
    return filter_leads_where(leads, client_id, city, category, priority, status).select(
        "id", "matched_client_id", "city", "category", "priority", "status")


FILTER_LEADS_SQL = """
SELECT id, matched_client_id, city, category, priority, status FROM leads
WHERE city = 'Toronto' AND priority = 'High'
"""


def default_agent_id(users: DataFrame) -> int | None:
    row = (users.where(F.lower(F.btrim("role", F.lit(R.WHITESPACE))) == "agent")
           .agg(F.min("id")).first())
    return row[0] if row else None


def role_scope(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    """(kind, id) of every lead and task the operator may see, none for an unknown one; default: the lowest-id agent."""
    cat = open_tables(spark, root)
    user_id = default_agent_id(cat.app_users) if user_id is None else user_id
    role, name = user_scope(spark, cat.app_users, -1 if user_id is None else user_id)
    leads = scope_leads(cat.leads, role, name).select(F.lit("lead").alias("kind"), "id")
    tasks = scope_tasks(cat.follow_up_tasks, role, name).select(F.lit("task").alias("kind"), "id")
    return leads.unionByName(tasks)


def lead_feed(spark: SparkSession, root: str, user_id: int | None = None, client_id=None, city="",
              category="", priority="", status="") -> DataFrame:
    """Filtered, role-scoped leads with client name: High, Medium, other; newest first."""
    cat = open_tables(spark, root)
    role, name = user_scope(spark, cat.app_users, user_id)
    leads = scope_leads(filter_leads_where(cat.leads, client_id, city, category, priority, status), role, name)
    names = client_names(cat.client_profiles).select("client_id", "client_name")
    rows = (leads.select("id", "priority", "created_at", "status", "owner", "matched_client_id")
            .join(names, F.col("matched_client_id") == F.col("client_id"), "left")
            .withColumn("_rank", priority_rank()))
    ranked = with_position(rows, [F.col("_rank"), F.col("created_at").desc(), F.col("id").desc()])
    return ranked.select("position", "id", "priority", "created_at", "status", "owner", "client_name")


def open_task_queue(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    """Role-scoped tasks not closed, earliest due first, with lead context and client."""
    cat = open_tables(spark, root)
    role, name = user_scope(spark, cat.app_users, user_id)
    tasks = scope_tasks(cat.follow_up_tasks, role, name).where(~F.col("status").eqNullSafe("Closed"))
    rows = _tasks_context(cat, tasks)
    ranked = with_position(rows, [F.col("due_date"), F.col("id")])
    return ranked.select("position", "id", "due_date", "task", "owner", "context", "priority", "client_name")


def approval_queue(spark: SparkSession, root: str) -> DataFrame:
    """The ten leads awaiting outreach approval to review first."""
    cat = open_tables(spark, root)
    names = client_names(cat.client_profiles).select("client_id", "client_name")
    waiting = (cat.leads.where(F.col("outreach_status") == "Needs approval")
               .select("id", "priority", "created_at", "category", "city", "matched_client_id")
               .withColumn("_rank", priority_rank()))
    top = top_k(waiting, [F.col("_rank"), F.col("created_at").desc(), F.col("id").desc()], 10)
    return (top.join(names, F.col("matched_client_id") == F.col("client_id"), "left")
            .select("position", "id", "priority", "created_at", "category", "city", "client_name"))


def recent_activity(spark: SparkSession, root: str) -> DataFrame:
    """The twenty newest timeline entries with each lead's category and city."""
    cat = open_tables(spark, root)
    top = top_k(cat.lead_events, [F.col("created_at").desc(), F.col("id").desc()], 20)
    leads = cat.leads.select(F.col("id").alias("_lid"), "category", "city")
    return (top.join(leads, F.col("lead_id") == F.col("_lid"), "left")
            .select("position", "id", "lead_id", "event_type", "note", "actor", "created_at", "category", "city"))


RECENT_ACTIVITY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY e.created_at DESC, e.id DESC) AS INT) AS position, e.id, e.lead_id,
       e.event_type, e.note, e.actor, e.created_at, l.category, l.city
FROM (SELECT * FROM lead_events ORDER BY created_at DESC, id DESC LIMIT 20) e LEFT JOIN leads l ON l.id = e.lead_id
"""


def recent_audit(spark: SparkSession, root: str) -> DataFrame:
    """The twenty newest audit records."""
    top = top_k(open_tables(spark, root).audit_logs, [F.col("created_at").desc(), F.col("id").desc()], 20)
    return top.select("position", "id", "actor", "action", "entity_type", "entity_id", "detail", "created_at")


RECENT_AUDIT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INT) AS position, id, actor, action,
       entity_type, entity_id, detail, created_at
FROM (SELECT * FROM audit_logs ORDER BY created_at DESC, id DESC LIMIT 20)
"""


def client_directory(spark: SparkSession, root: str) -> DataFrame:
    """All client profiles (inactive included) by name, then id."""
    clients = normalize_clients(open_tables(spark, root).client_profiles)
    ranked = with_position(clients, [F.col("name"), F.col("id")])
    return ranked.select("position", "id", "name", "category", "city", "service_area", "status")


def user_directory(spark: SparkSession, root: str, active_only: bool = True) -> DataFrame:
    """Loaded operators (active only by default) by role, name, id."""
    users = load_users(open_tables(spark, root).app_users).where(F.col("outcome") == "loaded")
    if active_only:
        users = users.where("active")
    ranked = with_position(users, [F.col("role"), F.col("name"), F.col("id")])
    return ranked.select("position", "id", "email", "name", "role", "active")


def _agent_users(users: DataFrame) -> DataFrame:
    return load_users(users).where((F.col("outcome") == "loaded") & (F.col("role") == "agent"))


def kpis_per_agent(spark: SparkSession, root: str) -> DataFrame:
    """Each agent's role-scoped headline metrics, from one per-owner aggregate.

    An agent sees its own leads plus the unassigned ones, so per-owner totals are
    computed once and each agent adds the 'Unassigned' totals to its own.
    """
    cat = open_tables(spark, root)
    leads = cat.leads.select("owner", F.lit(1).alias("_l"),
                             F.col("status").isin(*R.QUALIFIED_STATUSES).cast("int").alias("_q"),
                             (F.col("priority") == "High").cast("int").alias("_h"),
                             (F.col("status") == "Converted").cast("int").alias("_c"),
                             F.col("budget").alias("_v"), F.lit(0).alias("_t"))
    tasks = cat.follow_up_tasks.where(~F.col("status").eqNullSafe("Closed")).select(
        "owner", F.lit(0).alias("_l"), F.lit(0).alias("_q"), F.lit(0).alias("_h"), F.lit(0).alias("_c"),
        F.lit(None).cast("bigint").alias("_v"), F.lit(1).alias("_t"))
    per_owner = leads.unionByName(tasks).groupBy("owner").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("_l", "_q", "_h", "_c", "_t")],
        F.coalesce(F.sum("_v"), F.lit(0)).cast("bigint").alias("_v"))
    # The 'Unassigned' totals are a single row: read once on the driver and added as literals.
    row = per_owner.where(F.col("owner") == "Unassigned").first()
    shared = {c: (row[c] if row is not None else 0) for c in ("_l", "_q", "_h", "_c", "_v")}
    agents = _agent_users(cat.app_users).select(F.col("id").alias("user_id"), "name")
    own = agents.join(per_owner, F.col("name") == F.col("owner"), "left")
    add = lambda c: (F.coalesce(F.col(c), F.lit(0)) + F.when(F.col("name") == "Unassigned", 0)
                     .otherwise(F.lit(shared[c]))).cast("bigint")
    out = own.select("user_id", "name", add("_l").alias("lead_count"), add("_q").alias("qualified_count"),
                     add("_h").alias("high_priority_leads"),
                     F.coalesce("_t", F.lit(0)).cast("bigint").alias("follow_up_queue"),
                     add("_v").alias("estimated_opportunity_value"), add("_c").alias("_converted"))
    return out.withColumn("conversion_rate", rate_one_decimal("_converted", "lead_count")).drop("_converted")


def analytics_overview(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    """One operator's analytics in one row: headline counts, conversion rate and count maps."""
    cat = open_tables(spark, root)
    role, name = user_scope(spark, cat.app_users, user_id)
    leads = scope_leads(cat.leads, role, name)
    tasks = scope_tasks(cat.follow_up_tasks, role, name)
    k = _kpis(leads, tasks).select(*KPI_COLUMNS, "conversion_rate")
    grouped = (leads.groupingSets([["category"], ["city"], ["status"]], "category", "city", "status")
               .agg(F.count("*").alias("n"), F.grouping_id().alias("_g")))
    maps = grouped.agg(
        F.map_from_entries(F.collect_list(F.when(F.col("_g") == 3, F.struct("category", "n"))))
        .alias("leads_by_category"),
        F.map_from_entries(F.collect_list(F.when(F.col("_g") == 5, F.struct("city", "n")))).alias("leads_by_city"),
        F.map_from_entries(F.collect_list(F.when(F.col("_g") == 6, F.struct("status", "n")))).alias("status_counts"))
    # Two one-row frames combined by union and a max per column, not by a join.
    both = k.unionByName(maps, allowMissingColumns=True)
    cols = [*KPI_COLUMNS, "conversion_rate"]
    return both.agg(*[F.max(c).alias(c) for c in cols],
                    *[F.first(c, ignorenulls=True).alias(c) for c in ("leads_by_category", "leads_by_city",
                                                                       "status_counts")])


def daily_report(spark: SparkSession, root: str, title: str = "Lead operations") -> DataFrame:
    """The daily Markdown report as numbered lines."""
    cat = open_tables(spark, root)
    k = _kpis(cat.leads, cat.follow_up_tasks)
    rate = F.when(F.col("lead_count") == 0, F.lit("0")).otherwise(F.format_number("conversion_rate", 1))
    head = k.select(F.inline(F.array(*[F.struct(F.lit(i).alias("_o"), line.alias("line")) for i, line in enumerate([
        F.lit(f"# {title} daily report"), F.lit(""),
        F.concat(F.lit("- Daily lead count: "), F.col("lead_count")),
        F.concat(F.lit("- High priority leads: "), F.col("high_priority_leads")),
        F.concat(F.lit("- Follow-up queue: "), F.col("follow_up_queue")),
        F.concat(F.lit("- Estimated opportunity value: $"), thousands("estimated_opportunity_value")),
        F.concat(F.lit("- Conversion rate: "), rate, F.lit("%")),
        F.lit(""), F.lit("## Leads by category"), F.lit("")])])))
    head = head.select(F.lit(0).alias("_s"), F.col("_o").cast("long").alias("_o"), "line")
    cats = cat.leads.groupBy("category").agg(F.count("*").alias("n"), F.min("id").alias("_o")).select(
        F.lit(1).alias("_s"), "_o", F.concat(F.lit("- "), F.col("category"), F.lit(": "), F.col("n")).alias("line"))
    mid = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i).cast("long").alias("_o"), F.lit(t).alias("line")) for i, t in enumerate(
            ["", "## Pipeline status", ""])]))).select(F.lit(2).alias("_s"), "_o", "line")
    stats = cat.leads.groupBy("status").agg(F.count("*").alias("n"), F.min("id").alias("_o")).select(
        F.lit(3).alias("_s"), "_o", F.concat(F.lit("- "), F.col("status"), F.lit(": "), F.col("n")).alias("line"))
    lines = head.unionByName(cats).unionByName(mid).unionByName(stats)
    ranked = with_position(lines, [F.col("_s"), F.col("_o")], name="line_no")
    return ranked.select(F.col("line_no").cast("int"), "line")


def write_daily_report(report: DataFrame, path: str) -> None:
    """Write the report lines, in order, as one Markdown text file under ``path`` (a new folder)."""
    report.coalesce(1).sortWithinPartitions("line_no").select("line").write.text(path)
