"""Jobs applying the lifecycle command log to the stored leads and tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadmill.operators import lifecycle as L
from leadmill.session import cut_lineage
from leadmill.sources.tables import Catalog, open_tables, read_commands


def _accepted(cat: Catalog, reused: bool = False) -> DataFrame:
    """Accepted distinct commands; stored once in the checkpoint folder when a job reads them several times."""
    acc = L.accepted(cat.lead_commands, cat.leads)
    return cut_lineage(acc, "accepted-commands") if reused else acc


def _well_formed(cat: Catalog, *ops: str) -> DataFrame:
    return L.well_formed(read_commands(cat.spark, cat.root, *ops))


def command_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected distinct command with its reason."""
    cat = open_tables(spark, root)
    return (L.validate_commands(cat.lead_commands, cat.leads).where(F.col("reason").isNotNull())
            .select("seq", "op", "target_id", "reason"))


def apply_status(spark: SparkSession, root: str) -> DataFrame:
    """Final status and accumulated notes of every lead after accepted status and approve commands."""
    cat = open_tables(spark, root)
    out = L.apply_to_leads(cat.leads, _well_formed(cat, "status", "approve"))
    return out.select("id", F.col("new_status").alias("status"), F.col("new_notes").alias("notes"),
                      F.coalesce("status_changes", F.lit(0)).cast("bigint").alias("status_changes"))


def apply_approval(spark: SparkSession, root: str) -> DataFrame:
    """Leads with an accepted approval: approved outreach, state and action, and their status."""
    cat = open_tables(spark, root)
    out = L.apply_to_leads(cat.leads, _well_formed(cat, "status", "approve")).where(F.col("approvals") > 0)
    return out.select("id", F.col("new_outreach_status").alias("outreach_status"),
                      F.col("new_workflow_state").alias("workflow_state"),
                      F.col("new_next_action").alias("next_action"), F.col("new_status").alias("status"),
                      F.col("approvals").cast("bigint"), "last_approved_seq")


def apply_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Lead owner and task owner of every task whose lead exists."""
    cat = open_tables(spark, root)
    acc = _accepted(cat, reused=True)
    leads = L.lead_owners(cat.leads, acc)
    owners = L.task_owners(cat.follow_up_tasks, cat.leads, acc)
    return owners.join(leads, "lead_id").select("task_id", "lead_id", "lead_owner", "task_owner")


def apply_attachments(spark: SparkSession, root: str) -> DataFrame:
    """lead_attachments rows of accepted attach commands, the latest per lead marked current."""
    cat = open_tables(spark, root)
    rows = L.attachment_rows(_well_formed(cat, "attach"))
    return rows.join(cat.leads.select(F.col("id").alias("lead_id")), "lead_id", "left_semi").select(
        "seq", "lead_id", "file_name", "content_type", "storage_path", "uploaded_by", "created_at", "is_current")


def close_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Task status after accepted close commands; a closed task never reopens."""
    cat = open_tables(spark, root)
    closes = L.close_fold(_well_formed(cat, "close"))
    return (cat.follow_up_tasks.join(closes, F.col("id") == F.col("task_id"), "left")
            .select("id", F.when(F.col("first_close_seq").isNotNull(), F.lit("Closed")).otherwise(F.col("status"))
                    .alias("status"), "first_close_seq",
                    F.coalesce("close_commands", F.lit(0)).cast("bigint").alias("close_commands")))


def reschedule_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Task due dates after accepted schedule commands, closed tasks included."""
    cat = open_tables(spark, root)
    sched = L.schedule_fold(_well_formed(cat, "schedule"))
    return (cat.follow_up_tasks.join(sched, F.col("id") == F.col("task_id"), "left")
            .select("id", F.coalesce("f_due_date", "due_date").alias("due_date"),
                    F.coalesce("reschedules", F.lit(0)).cast("bigint").alias("reschedules")))


def lifecycle_events(spark: SparkSession, root: str) -> DataFrame:
    """Timeline rows written by accepted commands."""
    cat = open_tables(spark, root)
    return L.lifecycle_event_rows(_accepted(cat), cat.follow_up_tasks)


def lifecycle_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows written by accepted commands."""
    cat = open_tables(spark, root)
    return L.lifecycle_audit_rows(_accepted(cat))


def approval_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Notices to matched clients for approved outreach; rows to send later."""
    cat = open_tables(spark, root)
    return L.approval_notices(_accepted(cat), cat.leads, cat.client_profiles)


def lead_command_apply(spark: SparkSession, root: str) -> DataFrame:
    """New lead snapshot after the whole command log."""
    cat = open_tables(spark, root)
    out = L.apply_to_leads(cat.leads, _accepted(cat, reused=True))
    return out.select("id", F.col("new_status").alias("status"), F.col("new_notes").alias("notes"),
                      F.col("new_owner").alias("owner"), F.col("new_outreach_status").alias("outreach_status"),
                      F.col("new_workflow_state").alias("workflow_state"),
                      F.col("new_next_action").alias("next_action"),
                      F.col("new_attachment_name").alias("attachment_name"),
                      F.col("new_updated_at").alias("updated_at"))
