"""Bulk application of an ordered log of lifecycle commands to lead and task snapshots.

The result equals applying the accepted commands one at a time in ``seq`` order, but
is computed set-wise:

* last-writer-wins fields (status, owner, attachment, due date) are ``max_by(value, seq)``
  aggregates, which combine partially before the shuffle, so a target holding a large
  share of all commands does not concentrate work in one task;
* accumulated notes are an ordered concatenation in two levels (see ``keyed``);
* a task's owner is the last assignment on its lead *before* the task's first close,
  an as-of lookup done with the bucketed ``prior_max``.

Notes fold: each accepted status command sets notes to the non-empty ones of
(notes, note) joined by a newline and stripped at both ends. Folded over a sequence
this equals: the stored notes (right-stripped when the first command's note is blank),
then every non-blank note right-stripped, joined by newlines and stripped once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from leadmill.functions import rules as R
from leadmill.functions.text import null_as_empty, rstrip_ws, strip_ws
from leadmill.operators.keyed import ordered_concat, prior_max

LEAD_OPS = ("status", "assign", "approve", "attach")
TASK_OPS = ("close", "schedule")
NEVER = (1 << 63) - 1

APPROVED_OUTREACH = "Approved"
APPROVED_STATE = "Approved for outreach"
APPROVED_ACTION = "Send through approved channel"


def command_fault(lead_exists: F.Column) -> F.Column:
    """The first check that a command fails, NULL if none; only lead commands need their lead."""
    op = F.col("op")
    return (F.when(~op.isin(*R.COMMAND_OPS), "Unsupported command")
            .when(op.isin(*LEAD_OPS) & ~lead_exists, "Lead not found")
            .when((op == "status") & ~F.coalesce(F.col("status").isin(*R.LEAD_STATUSES), F.lit(False)),
                  "Unsupported lead status")
            .when((op == "schedule") & (F.col("due_date").isNull() | (F.col("due_date") == "")),
                  "Due date is required"))


def validate_commands(commands: DataFrame, leads: DataFrame) -> DataFrame:
    """Every distinct command with ``reason`` (NULL when accepted), first failing check wins."""
    lead_ids = leads.select(F.col("id").alias("_lead_id"))
    joined = commands.join(lead_ids, F.col("target_id") == F.col("_lead_id"), "left")
    return joined.withColumn("reason", command_fault(F.col("_lead_id").isNotNull())).drop("_lead_id")


def well_formed(commands: DataFrame) -> DataFrame:
    """Commands that are accepted if their lead exists.

    Enough for everything that is folded per target and then joined to the stored rows:
    commands on missing leads find no row there, and the commands of a busy target are
    summed up before any shuffle by target.
    """
    return commands.where(command_fault(F.lit(True)).isNull())


def accepted(commands: DataFrame, leads: DataFrame) -> DataFrame:
    return validate_commands(commands, leads).where(F.col("reason").isNull()).drop("reason")


def lead_fold(acc: DataFrame) -> DataFrame:
    """One row per lead with accepted lead commands: the last-writer-wins state, counts and first note."""
    lead_cmds = acc.where(F.col("op").isin(*LEAD_OPS))
    op = F.col("op")
    writes_status = op.isin("status", "approve")
    new_status = F.when(op == "approve", F.lit("Contacted")).otherwise(F.col("status"))
    is_status = op == "status"
    return lead_cmds.groupBy(F.col("target_id").alias("lead_id")).agg(
        F.max_by(F.when(writes_status, new_status), F.when(writes_status, F.col("seq"))).alias("f_status"),
        F.count_if(is_status).alias("status_changes"),
        F.min_by(F.when(is_status, null_as_empty("note")), F.when(is_status, F.col("seq"))).alias("f_first_note"),
        F.count_if(op == "approve").alias("approvals"),
        F.max(F.when(op == "approve", F.col("seq"))).alias("last_approved_seq"),
        F.max_by(F.when(op == "assign", null_as_empty("owner")), F.when(op == "assign", F.col("seq")))
        .alias("f_owner"),
        F.max(F.when(op == "assign", F.col("seq"))).alias("_last_assign"),
        F.max_by(F.when(op == "attach", F.struct(null_as_empty("file_name").alias("name"),
                                                 null_as_empty("storage_path").alias("path"),
                                                 null_as_empty("content_type").alias("type"))),
                 F.when(op == "attach", F.col("seq"))).alias("f_attachment"),
        F.max_by("issued_at", "seq").alias("f_updated_at"),
    )


def notes_text(acc: DataFrame) -> DataFrame:
    """Per lead: the non-blank status notes, right-stripped, joined by newlines in seq order."""
    notes = (acc.where((F.col("op") == "status"))
             .select(F.col("target_id").alias("lead_id"), "seq", rstrip_ws(null_as_empty("note")).alias("_note"))
             .where(strip_ws("_note") != ""))
    return ordered_concat(notes, ["lead_id"], "seq", "_note", "f_notes")


def folded_notes(stored_notes, first_note, joined_notes, changes) -> F.Column:
    """Final notes from the stored notes, the first status note and the joined later notes."""
    head = F.when(strip_ws(first_note) == "", rstrip_ws(stored_notes)).otherwise(stored_notes)
    parts = F.filter(F.array(head, F.coalesce(joined_notes, F.lit(""))), lambda x: x != "")
    return F.when(F.coalesce(changes, F.lit(0)) == 0, stored_notes).otherwise(strip_ws(F.array_join(parts, "\n")))


def apply_to_leads(leads: DataFrame, acc: DataFrame) -> DataFrame:
    """The new lead snapshot columns after all accepted commands (stored values where none apply)."""
    fold = lead_fold(acc).join(notes_text(acc), "lead_id", "left")
    out = leads.join(fold, F.col("id") == F.col("lead_id"), "left")
    approved = F.coalesce(F.col("approvals"), F.lit(0)) > 0
    return (out
            .withColumn("new_status", F.coalesce("f_status", "status"))
            .withColumn("new_notes", folded_notes(F.col("notes"), F.col("f_first_note"), F.col("f_notes"),
                                                  F.col("status_changes")))
            .withColumn("new_owner", F.coalesce("f_owner", "owner"))
            .withColumn("new_outreach_status", F.when(approved, APPROVED_OUTREACH).otherwise(F.col("outreach_status")))
            .withColumn("new_workflow_state", F.when(approved, APPROVED_STATE).otherwise(F.col("workflow_state")))
            .withColumn("new_next_action", F.when(approved, APPROVED_ACTION).otherwise(F.col("next_action")))
            .withColumn("new_attachment_name", F.coalesce("f_attachment.name", "attachment_name"))
            .withColumn("new_attachment_path", F.coalesce("f_attachment.path", "attachment_path"))
            .withColumn("new_attachment_type", F.coalesce("f_attachment.type", "attachment_type"))
            .withColumn("new_updated_at", F.coalesce("f_updated_at", "updated_at")))


def lead_owners(leads: DataFrame, acc: DataFrame) -> DataFrame:
    """(lead_id, lead_owner): the owner of each lead's last accepted assignment, else the stored owner."""
    last = (acc.where(F.col("op") == "assign").groupBy(F.col("target_id").alias("lead_id"))
            .agg(F.max_by(null_as_empty("owner"), "seq").alias("_owner")))
    return (leads.select(F.col("id").alias("lead_id"), "owner").join(last, "lead_id", "left")
            .select("lead_id", F.coalesce("_owner", "owner").alias("lead_owner")))


def close_fold(acc: DataFrame) -> DataFrame:
    return (acc.where(F.col("op") == "close").groupBy(F.col("target_id").alias("task_id"))
            .agg(F.min("seq").alias("first_close_seq"), F.count("*").alias("close_commands")))


def schedule_fold(acc: DataFrame) -> DataFrame:
    return (acc.where(F.col("op") == "schedule").groupBy(F.col("target_id").alias("task_id"))
            .agg(F.max_by("due_date", "seq").alias("f_due_date"), F.count("*").alias("reschedules")))


def task_owners(tasks: DataFrame, leads: DataFrame, acc: DataFrame) -> DataFrame:
    """Owner of each task whose lead exists: the last assignment on its lead before its first close."""
    lead_ids = leads.select(F.col("id").alias("lead_id"))
    probes = (tasks.join(lead_ids, "lead_id", "left_semi")
              .join(close_fold(acc), F.col("id") == F.col("task_id"), "left")
              .select(F.col("id").alias("task_id"), "lead_id", F.col("owner").alias("stored_owner"),
                      F.col("status").alias("stored_status"),
                      F.coalesce("first_close_seq", F.lit(NEVER)).alias("_order"),
                      F.lit(None).cast("struct<seq:bigint,owner:string>").alias("_assign")))
    assigns = (acc.where(F.col("op") == "assign")
               .select(F.lit(None).cast("bigint").alias("task_id"), F.col("target_id").alias("lead_id"),
                       F.lit(None).cast("string").alias("stored_owner"), F.lit(None).cast("string").alias("stored_status"),
                       F.col("seq").alias("_order"),
                       F.struct(F.col("seq"), null_as_empty("owner").alias("owner")).alias("_assign")))
    both = prior_max(probes.unionByName(assigns), ["lead_id"], "_order", "_assign", "_prior")
    return (both.where(F.col("task_id").isNotNull())
            .select("task_id", "lead_id",
                    F.when(F.col("stored_status") == "Closed", F.col("stored_owner"))
                    .otherwise(F.coalesce("_prior.owner", "stored_owner")).alias("task_owner")))


def apply_to_tasks(tasks: DataFrame, leads: DataFrame, acc: DataFrame) -> DataFrame:
    """The tasks, all columns, after accepted commands: owners, closes and due dates."""
    owners = task_owners(tasks, leads, acc).select("task_id", F.col("task_owner").alias("_owner"))
    out = tasks
    for fold in (owners, close_fold(acc), schedule_fold(acc)):
        out = out.join(fold, F.col("id") == F.col("task_id"), "left").drop("task_id")
    return out.withColumns({"owner": F.coalesce("_owner", "owner"), "due_date": F.coalesce("f_due_date", "due_date"),
                            "status": F.when(F.col("close_commands") > 0, "Closed").otherwise(F.col("status"))}).select(*tasks.columns)


def _p(c) -> F.Column:
    return null_as_empty(c)


def lifecycle_event_rows(acc: DataFrame, tasks: DataFrame) -> DataFrame:
    """Timeline rows of accepted commands; close/schedule of a missing task give none."""
    task_leads = tasks.select(F.col("id").alias("_tid"), F.col("lead_id").alias("_task_lead"))
    op = F.col("op")
    lead_part = acc.where(op.isin(*LEAD_OPS)).withColumn("lead_id", F.col("target_id"))
    task_part = (acc.where(op.isin(*TASK_OPS)).join(task_leads, F.col("target_id") == F.col("_tid"))
                 .withColumn("lead_id", F.col("_task_lead")).drop("_tid", "_task_lead"))
    rows = lead_part.unionByName(task_part)
    event_type = (F.when(op == "status", "status").when(op == "assign", "assignment").when(op == "approve", "approval")
                  .when(op == "attach", "attachment").otherwise("task"))
    note = (F.when(op == "status", F.when(_p("note") != "", F.concat(_p("status"), F.lit(": "), _p("note")))
                   .otherwise(F.concat(F.lit("Status changed to "), _p("status"))))
            .when(op == "assign", F.concat(F.lit("Assigned to "), _p("owner")))
            .when(op == "approve", F.lit("Outreach draft approved for use in an approved workflow."))
            .when(op == "attach", F.concat(F.lit("Attached metadata for "), _p("file_name")))
            .when(op == "close", F.concat(F.lit("Closed task "), F.col("target_id").cast("string")))
            .otherwise(F.concat(F.lit("Follow-up task "), F.col("target_id").cast("string"),
                                F.lit(" rescheduled to "), _p("due_date"))))
    return rows.select("seq", "lead_id", "actor", event_type.alias("event_type"), note.alias("note"),
                       F.col("issued_at").alias("created_at"))


def lifecycle_audit_rows(acc: DataFrame) -> DataFrame:
    op = F.col("op")
    action = (F.when(op == "status", "lead.status_changed").when(op == "assign", "lead.assigned")
              .when(op == "approve", "outreach.approved").when(op == "attach", "lead.attachment_added")
              .when(op == "close", "task.closed").otherwise("task.rescheduled"))
    entity = F.when(op.isin(*TASK_OPS), "task").otherwise("lead")
    detail = (F.when(op == "status", F.concat(F.lit("Status changed to "), _p("status")))
              .when(op == "assign", F.concat(F.lit("Assigned to "), _p("owner")))
              .when(op == "approve", F.lit("Human-reviewed draft approved"))
              .when(op == "attach", _p("file_name"))
              .when(op == "close", F.lit("Follow-up task closed"))
              .otherwise(F.concat(F.lit("Due "), _p("due_date"))))
    return acc.select("seq", "actor", action.alias("action"), entity.alias("entity_type"),
                      F.col("target_id").alias("entity_id"), detail.alias("detail"),
                      F.col("issued_at").alias("created_at"))


def attachment_rows(acc: DataFrame) -> DataFrame:
    """lead_attachments rows of accepted attach commands; the highest seq per lead is current."""
    att = acc.where(F.col("op") == "attach").select(
        "seq", F.col("target_id").alias("lead_id"), _p("file_name").alias("file_name"),
        _p("content_type").alias("content_type"), _p("storage_path").alias("storage_path"),
        F.col("actor").alias("uploaded_by"), F.col("issued_at").alias("created_at"))
    # Joined on (lead_id, seq), which is unique, so a busy lead is not a hot join key.
    latest = att.groupBy("lead_id").agg(F.max("seq").alias("seq")).withColumn("is_current", F.lit(True))
    return (att.join(latest, ["lead_id", "seq"], "left")
            .withColumn("is_current", F.coalesce("is_current", F.lit(False))))


def approval_notices(acc: DataFrame, leads: DataFrame, profiles: DataFrame) -> DataFrame:
    """One notice per accepted approval whose lead's client has a contact email; nothing is sent."""
    approvals = acc.where(F.col("op") == "approve").select("seq", F.col("target_id").alias("lead_id"))
    lead_info = leads.select(F.col("id").alias("lead_id"), "matched_client_id", "category", "city")
    contacts = (profiles.select(F.col("id").alias("matched_client_id"), strip_ws("contact_email").alias("recipient"))
                .where(F.col("recipient").isNotNull() & (F.col("recipient") != "")))
    summary = F.concat(F.col("category"), F.lit(" lead in "), F.col("city"))
    return (approvals.join(lead_info, "lead_id").join(contacts, "matched_client_id")
            .select("seq", "lead_id", "recipient", summary.alias("lead_summary"),
                    F.concat(F.lit("Approved outreach: "), summary).alias("subject"),
                    F.concat(F.lit("An outreach draft for your "), summary,
                             F.lit(" was approved and is ready to send through an approved channel.")).alias("body")))
