"""Intake: outcomes of incoming leads and the rows a created lead adds to every table.

Incoming rows arrive normalized (see ``leadmill.sources``) with an ``error`` column that
is NULL for valid rows. Outcomes:

* reject mode (API channels, CSV, feeds): a valid row repeating a stored lead's key or
  an earlier valid row's key is a duplicate; the first arrival of a key new to history
  is created;
* form mode (channel 'form'): always created, flagged with duplicate probability 92
  when the key repeats history or an earlier valid row.

A duplicate's error names the highest id among stored leads and leads created from
earlier rows with the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from leadmill.functions import rules as R
from leadmill.functions import text as T
from leadmill.operators import dedup
from leadmill.operators.keyed import prior_max
from leadmill.operators.ordering import exclusive_prefix_sum

LEAD_COLUMNS = (
    "id", "source", "category", "city", "context", "urgency", "budget", "client_fit", "priority",
    "explanation", "matched_client_id", "outreach_status", "outreach_draft", "status", "notes",
    "next_action", "owner", "attachment_name", "attachment_path", "attachment_type", "source_url",
    "raw_source_text", "detected_intent", "urgency_label", "estimated_value", "contact_info",
    "match_score", "match_reasons", "workflow_state", "duplicate_probability", "spam_probability",
    "created_at", "updated_at")

DUPLICATE_ERROR = "Duplicate lead matches existing lead #"


def max_stored_id(leads: DataFrame) -> int:
    """Highest stored lead id (0 for an empty table): new ids are allocated above it."""
    value = leads.agg(F.max("id")).first()[0]
    return int(value or 0)


def key_stats(valid: DataFrame, leads: DataFrame, order) -> DataFrame:
    """Per duplicate key: first valid order value of the run and the stored history (one shuffle)."""
    order = F.col(order) if isinstance(order, str) else order
    incoming = valid.select(*dedup.KEY, order.alias("_o"), F.lit(None).cast("bigint").alias("_id"))
    o_type = incoming.schema["_o"].dataType.simpleString()
    stored = dedup.with_dup_key(leads.select("id", "category", "city", "context", "budget")).select(
        *dedup.KEY, F.lit(None).cast(o_type).alias("_o"), F.col("id").alias("_id"))
    return (incoming.unionByName(stored).groupBy(*dedup.KEY)
            .agg(F.min("_o").alias("first_order"), F.max("_id").alias("dup_of_lead"),
                 F.count("_id").alias("dup_matches")))


def resolve_outcomes(incoming: DataFrame, leads: DataFrame, order: str, id_base: int,
                     lead_id: Column | None = None) -> DataFrame:
    """Outcome, error, lead_id and duplicate_probability for every incoming row.

    ``incoming`` has ``order`` (a unique long giving arrival order), ``channel``,
    category, city, context, budget and ``error``. ``lead_id`` is the expression for
    created rows (default ``id_base + order``, increasing with arrival).
    """
    lead_id = lead_id if lead_id is not None else (F.lit(id_base) + F.col(order))
    keyed = dedup.with_dup_key(incoming.where(F.col("error").isNull()))
    stats = key_stats(keyed, leads, order)
    is_form = F.col("channel") == "form"
    keyed = prior_max(keyed, list(dedup.KEY), order, F.when(is_form, F.col(order)), "_prior_form")
    keyed = keyed.join(stats, list(dedup.KEY), "left")
    seen = F.col("dup_of_lead").isNotNull() | (F.col("first_order") < F.col(order))
    created_before = F.greatest(
        F.when(F.col("dup_of_lead").isNull() & (F.col("first_order") < F.col(order)), F.col("first_order")),
        F.col("_prior_form"))
    dup_id = F.coalesce(F.lit(id_base) + created_before, F.col("dup_of_lead"))
    valid = (keyed
             .withColumn("outcome", F.when(is_form | ~seen, "created").otherwise("duplicate"))
             .withColumn("duplicate_probability",
                         F.when(is_form & seen, R.DUPLICATE_PROBABILITY).otherwise(0).cast("int"))
             .withColumn("lead_id", F.when(F.col("outcome") == "created", lead_id.cast("bigint")))
             .withColumn("duplicate_of", F.when(F.col("outcome") == "duplicate", dup_id))
             .withColumn("error", F.when(F.col("outcome") == "duplicate",
                                         F.concat(F.lit(DUPLICATE_ERROR), F.col("duplicate_of").cast("string"))))
             .drop("_prior_form", "first_order", "dup_of_lead", "dup_matches", *dedup.KEY))
    invalid = (incoming.where(F.col("error").isNotNull())
               .withColumn("outcome", F.lit("error"))
               .withColumn("duplicate_probability", F.lit(None).cast("int"))
               .withColumn("lead_id", F.lit(None).cast("bigint"))
               .withColumn("duplicate_of", F.lit(None).cast("bigint")))
    return valid.unionByName(invalid)


def build_lead_rows(scored: DataFrame, agent_names: DataFrame | None = None) -> DataFrame:
    """The 33 stored lead columns (plus pass-through inputs) for created, scored rows.

    Expects the scored columns, ``lead_id``, ``duplicate_probability``, ``received_at``,
    ``channel``, ``actor`` and the optional payload values ``in_*`` (NULL when absent).
    """
    df = scored
    if agent_names is not None:
        df = df.join(agent_names.withColumnRenamed("agent_name", "actor")
                     .withColumn("_actor_is_agent", F.lit(True)), "actor", "left")
        form_agent = (F.col("channel") == "form") & F.col("_actor_is_agent").isNotNull()
    else:
        form_agent = F.lit(False)
    matched = F.col("matched_client_id").isNotNull()
    tone = T.outreach_tone(F.col("in_tone"))
    df = (df
          .withColumn("status", F.coalesce("in_status", F.when(F.col("priority").isin("High", "Medium"),
                                                                "Qualified").otherwise("New")))
          .withColumn("owner", F.when(form_agent, F.col("actor")).otherwise(
              F.coalesce("in_owner", F.lit("Unassigned"))))
          .withColumn("next_action", F.coalesce("in_next_action", F.when(
              matched, "Approve client match and outreach draft").otherwise("Review unmatched opportunity")))
          .withColumn("notes", T.null_as_empty("in_notes"))
          .withColumn("attachment_name", T.null_as_empty("in_attachment_name"))
          .withColumn("attachment_path", T.null_as_empty("in_attachment_path"))
          .withColumn("attachment_type", T.null_as_empty("in_attachment_type"))
          .withColumn("outreach_status", F.lit("Needs approval"))
          .withColumn("outreach_draft", T.outreach_draft("category", "city", tone))
          .withColumn("estimated_value", F.col("budget"))
          .withColumn("reason_list", F.col("match_reasons"))
          .withColumn("match_reasons", F.array_join("match_reasons", "\n"))
          .withColumn("created_at", F.col("received_at"))
          .withColumn("updated_at", F.col("received_at"))
          .withColumn("id", F.col("lead_id")))
    if agent_names is not None:
        df = df.drop("_actor_is_agent")
    return df


def task_rows(lead_rows: DataFrame) -> DataFrame:
    """One Open follow-up task per created lead; the task shares the lead's id."""
    due = F.coalesce(F.col("in_due_date"), F.date_format(F.date_add(F.to_date("received_at"), 1), "yyyy-MM-dd"))
    return lead_rows.select(
        "*",
        F.col("lead_id").alias("task_id"),
        F.col("matched_client_id").alias("client_id"),
        due.alias("due_date"),
        F.when(F.col("status") == "Qualified", "Review qualified lead and prepare follow-up")
        .otherwise(F.col("next_action")).alias("task"),
        F.col("owner").alias("task_owner"),
        F.lit("Open").alias("task_status"),
        F.col("received_at").alias("task_created_at"),
    )


def intake_event_rows(tasks: DataFrame, key_cols: list[str]) -> DataFrame:
    """Timeline of each created lead: 6 rows when matched, else 5, numbered from 1."""
    sys_actor = F.lit(R.SYSTEM_ACTOR)
    ev = lambda et, note, actor: F.struct(F.lit(et).alias("event_type"), note.alias("note"), actor.alias("actor"))
    events = F.array_compact(F.array(
        ev("discovered", F.concat(F.lit("Opportunity received from "), F.col("source"), F.lit(".")), F.col("actor")),
        ev("intent", F.concat(F.lit("Detected intent: "), F.col("detected_intent"), F.lit("; urgency: "),
                              F.col("urgency_label"), F.lit(".")), sys_actor),
        ev("qualification", F.col("explanation"), sys_actor),
        F.when(F.col("matched_client_id").isNotNull(),
               ev("client_match", F.concat(F.lit("Recommended "), F.col("matched_client_name"), F.lit(" at "),
                                           F.col("match_score"), F.lit("% match. "),
                                           F.array_join("reason_list", " ")), sys_actor)),
        ev("outreach", F.lit("Contextual outreach draft generated and marked Ready for approval."), sys_actor),
        ev("task", F.concat(F.lit("Created follow-up task due "), F.col("due_date"), F.lit(".")), sys_actor),
    ))
    return (tasks.select(*key_cols, "lead_id", "received_at", F.posexplode(events).alias("_pos", "_e"))
            .select(*key_cols, "lead_id", (F.col("_pos") + 1).cast("int").alias("position"),
                    "_e.event_type", "_e.note", "_e.actor", F.col("received_at").alias("created_at")))


def audit_rows(lead_rows: DataFrame, key_cols: list[str]) -> DataFrame:
    return lead_rows.select(
        *key_cols, "actor", F.lit("lead.created").alias("action"), F.lit("lead").alias("entity_type"),
        F.col("lead_id").alias("entity_id"),
        F.concat(F.lit("Created "), F.col("category"), F.lit(" lead in "), F.col("city")).alias("detail"),
        F.col("received_at").alias("created_at"))


def run_log_rows(tasks: DataFrame, duplicates: DataFrame, key_cols: list[str]) -> DataFrame:
    """Six workflow run rows per created lead and one Duplicate Detection row per duplicate."""
    w = R.WORKFLOWS
    run = lambda wf, detail: F.struct(F.lit(wf).alias("workflow"), detail.alias("detail"))
    steps = F.array(
        run(w[0], F.concat(F.lit("Received "), F.col("category"), F.lit(" opportunity from "), F.col("source"))),
        run(w[1], F.col("explanation")),
        run(w[2], F.concat(F.coalesce("matched_client_name", F.lit("No client")), F.lit("; match "),
                           F.col("match_score"), F.lit("%"))),
        run(w[3], F.concat(F.lit("Duplicate probability "), F.col("duplicate_probability"), F.lit("%"))),
        run(w[4], F.lit("Draft generated for human approval")),
        run(w[5], F.concat(F.lit("Task due "), F.col("due_date"))),
    )
    created = (tasks.select(*key_cols, "received_at", F.posexplode(steps).alias("_pos", "_r"))
               .select(*key_cols, (F.col("_pos") + 1).cast("int").alias("position"), "_r.workflow",
                       F.lit("Active").alias("status"), F.lit(1).cast("bigint").alias("records_processed"),
                       "_r.detail", F.col("received_at").alias("created_at")))
    dups = duplicates.select(
        *key_cols, F.lit(1).alias("position"), F.lit(w[3]).alias("workflow"), F.lit("Duplicate").alias("status"),
        F.lit(1).cast("bigint").alias("records_processed"),
        F.concat(F.lit("Matched existing opportunity #"), F.col("duplicate_of").cast("string")).alias("detail"),
        F.col("received_at").alias("created_at"))
    return created.unionByName(dups)


def dense_ids(created: DataFrame, group: str, group_order: list[str], within: str, id_base: int,
              out: str = "lead_id") -> DataFrame:
    """Number created rows base+1, base+2, ... in (group order, within) order.

    Counts per group (one row per file or document) get running offsets from a parallel
    prefix sum; rows are numbered inside their group, so no window spans the whole table.
    """
    counts = created.groupBy(group, *group_order).agg(F.count("*").alias("_n"))
    offsets = exclusive_prefix_sum(counts, [F.col(c) for c in group_order] + [F.col(group)], "_n", "_off").select(
        group, "_off")
    inside = Window.partitionBy(group).orderBy(within)
    return (created.join(offsets, group)
            .withColumn(out, (F.lit(id_base) + F.col("_off") + F.row_number().over(inside)).cast("bigint"))
            .drop("_off"))


def resolve_reject_outcomes(incoming: DataFrame, leads: DataFrame, order: Column, id_base: int,
                            group: str, group_order: list[str], within: str) -> DataFrame:
    """Reject-mode outcomes for file-like sources (CSV records, feed items).

    ``order`` is a total arrival order (a struct); new lead ids follow it densely. A
    duplicate names the stored lead with its key or, for a key new to history, the lead
    created from the key's first arrival.
    """
    keyed = dedup.with_dup_key(incoming.where(F.col("error").isNull())).withColumn("_ord", order)
    stats = key_stats(keyed, leads, "_ord")
    keyed = keyed.join(stats, list(dedup.KEY), "left")
    is_created = F.col("dup_of_lead").isNull() & (F.col("first_order") == F.col("_ord"))
    created = dense_ids(keyed.where(is_created), group, group_order, within, id_base)
    created_ids = created.select(*dedup.KEY, F.col("lead_id").alias("_first_lead"))
    dups = (keyed.where(~is_created).join(created_ids, list(dedup.KEY), "left")
            .withColumn("lead_id", F.lit(None).cast("bigint"))
            .withColumn("duplicate_of", F.coalesce("dup_of_lead", "_first_lead"))
            .drop("_first_lead"))
    valid = (created.withColumn("duplicate_of", F.lit(None).cast("bigint")).unionByName(dups)
             .withColumn("outcome", F.when(F.col("lead_id").isNotNull(), "created").otherwise("duplicate"))
             .withColumn("duplicate_probability", F.lit(0))
             .withColumn("error", F.when(F.col("outcome") == "duplicate",
                                         F.concat(F.lit(DUPLICATE_ERROR), F.col("duplicate_of").cast("string"))))
             .drop("_ord", "first_order", "dup_of_lead", "dup_matches", *dedup.KEY))
    invalid = (incoming.where(F.col("error").isNotNull())
               .withColumn("lead_id", F.lit(None).cast("bigint"))
               .withColumn("duplicate_of", F.lit(None).cast("bigint"))
               .withColumn("outcome", F.lit("error"))
               .withColumn("duplicate_probability", F.lit(None).cast("int")))
    return valid.unionByName(invalid)
