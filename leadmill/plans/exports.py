"""CSV exports of leads and tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadmill.functions.text import strip_ws
from leadmill.operators.ordering import with_position
from leadmill.operators.prepare import client_names, load_users
from leadmill.plans.dashboard import scope_tasks, user_scope
from leadmill.sources.tables import open_tables

LEAD_EXPORT_COLUMNS = (
    "id", "source", "category", "city", "context", "urgency", "client_fit", "priority", "status", "owner",
    "client_name", "outreach_status", "outreach_draft", "next_action", "notes", "source_url", "detected_intent",
    "urgency_label", "estimated_value", "contact_info", "match_score", "match_reasons", "workflow_state",
    "duplicate_probability", "spam_probability", "attachment_name", "created_at", "updated_at")
TASK_EXPORT_COLUMNS = ("id", "due_date", "task", "owner", "status", "context", "client_name")

# Writer options: doubled-quote escaping, empty strings written as empty, cells verbatim.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "lineSep": "\n",
}

# Rows of one CSV file of an export.
PART_ROWS = 1_000_000


def lead_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """All stored leads with client name, ordered by priority text then id."""
    cat = open_tables(spark, root)
    names = client_names(cat.client_profiles).select("client_id", "client_name")
    rows = (cat.leads.join(names, F.col("matched_client_id") == F.col("client_id"), "left")
            .withColumn("client_name", F.coalesce("client_name", F.lit(""))))
    ranked = with_position(rows, [F.col("priority"), F.col("id")])
    return ranked.select("position", *LEAD_EXPORT_COLUMNS)


def task_csv_export(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    """Follow-up tasks (closed included) with lead context and client name; agents get their own, unknown users none."""
    cat = open_tables(spark, root)
    tasks = scope_tasks(cat.follow_up_tasks, *user_scope(spark, cat.app_users, user_id))
    leads = cat.leads.select(F.col("id").alias("_lid"), "context")
    names = client_names(cat.client_profiles).select(F.col("client_id").alias("_cid"), "client_name")
    rows = (tasks.join(leads, F.col("lead_id") == F.col("_lid"), "left")
            .join(names, F.col("client_id") == F.col("_cid"), "left")
            .withColumn("context", F.coalesce("context", F.lit("")))
            .withColumn("client_name", F.coalesce("client_name", F.lit(""))))
    ranked = with_position(rows, [F.col("due_date"), F.col("id")])
    return ranked.select("position", *TASK_EXPORT_COLUMNS)


def write_export(ranked: DataFrame, path: str, part_rows: int = PART_ROWS) -> None:
    """Write CSV files with a header (also when empty) under ``path``, in ``position`` order by name.

    Each holds the next ``part_rows`` positions and is written by a task of its own.
    ``path`` must not exist yet: an export never replaces earlier files.
    """
    last = ranked.agg(F.max("position")).first()[0] or 1
    part = F.floor((F.col("position") - 1) / part_rows).cast("int")
    body = ranked.repartitionById((last - 1) // part_rows + 1, part).sortWithinPartitions("position").drop("position")
    body.write.options(**CSV_OPTIONS).csv(path)


def may_export(role: F.Column, kind: F.Column) -> F.Column:
    """Admins and managers export everything, agents only tasks."""
    return role.isin("admin", "manager") | ((role == "agent") & (kind == "tasks"))


def export_verdicts(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``verdict`` to requests (actor, kind): 'no user', 'allowed' or 'denied'.

    One of the loaded accounts with the actor's name that may export the kind is enough.
    """
    roles = load_users(users).where("outcome = 'loaded'").groupBy(F.col("name").alias("_name")).agg(F.collect_set("role").alias("_roles"))
    joined = requests.join(roles, strip_ws("actor") == F.col("_name"), "left")
    allowed = F.exists("_roles", lambda role: may_export(role, F.col("kind")))
    return joined.withColumn("verdict", F.when(F.col("_roles").isNull(), "no user").when(allowed, "allowed").otherwise("denied")).drop("_name", "_roles")


def check_export(spark: SparkSession, root: str, actor: str, kind: str) -> None:
    """Refuse an export that the actor's accounts don't allow; jobs without an account may export."""
    asked = spark.range(1).select(F.lit(actor).alias("actor"), F.lit(kind).alias("kind"))
    if export_verdicts(asked, open_tables(spark, root).app_users).first()["verdict"] == "denied":
        raise PermissionError(f"{actor} may not export {kind}")


def export_audit_row(spark: SparkSession, kind: str, actor: str, at: str) -> DataFrame:
    """The export.generated audit row of one export (no entity id)."""
    return spark.range(1).select(
        F.lit(actor).alias("actor"), F.lit("export.generated").alias("action"), F.lit("export").alias("entity_type"),
        F.lit(None).cast("bigint").alias("entity_id"), F.lit(f"Generated {kind} CSV").alias("detail"),
        F.lit(at).cast("timestamp_ntz").alias("created_at"))
