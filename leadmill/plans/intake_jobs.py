"""Jobs over pushed JSON payloads: normalization, validation, signals, matching, dedup, intake.

Each job takes (spark, root) where root is a folder holding the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from leadmill.functions import text as T
from leadmill.operators import dedup, intake
from leadmill.operators.matching import client_fit_pairs, best_client as _best_client
from leadmill.operators.prepare import active_profiles, agent_names
from leadmill.operators.scoring import score_leads as _score, with_text_signals
from leadmill.sources.payloads import normalize_payloads, validation_error
from leadmill.session import cut_lineage
from leadmill.sources.tables import Catalog, open_tables


def normalized_payloads(cat: Catalog, payloads: DataFrame | None = None) -> DataFrame:
    """Distinct payloads with normalized fields and their first validation error.

    Stored once in the checkpoint folder: every intake step filters and joins on these
    columns, and without the cut the normalization would be re-evaluated inside each
    pushed-down filter.
    """
    norm = normalize_payloads(cat.intake_payloads if payloads is None else payloads)
    return cut_lineage(norm.withColumn("error", validation_error()), "normalized-payloads")


def valid_payloads(cat: Catalog) -> DataFrame:
    return normalized_payloads(cat).where(F.col("error").isNull())


def normalize_leads(spark: SparkSession, root: str) -> DataFrame:
    """Aliases resolved, defaults applied, text trimmed and budget read, for every JSON object body."""
    return (normalize_payloads(open_tables(spark, root).intake_payloads).where("is_object")
            .select("seq", "source", "category", "city", "context", "budget", "source_url",
                    "raw_source_text", "contact_info"))


def validate_leads(spark: SparkSession, root: str) -> DataFrame:
    """valid flag and first failing rule per payload ('Malformed payload' for non-objects)."""
    return normalized_payloads(open_tables(spark, root)).select(
        "seq", F.col("error").isNull().alias("valid"), "error")


def lead_text_signals(spark: SparkSession, root: str) -> DataFrame:
    """Urgency, urgency label, buying intent and spam likelihood of each valid lead's context."""
    return with_text_signals(valid_payloads(open_tables(spark, root))).select(
        "seq", "urgency", "urgency_label", "detected_intent", "spam_probability")


def draft_outreach(spark: SparkSession, root: str) -> DataFrame:
    """First outreach draft per valid lead in its requested tone (professional by default)."""
    df = valid_payloads(open_tables(spark, root)).withColumn("tone", T.outreach_tone(F.col("in_tone")))
    return df.select("seq", "tone", T.outreach_draft("category", "city", "tone").alias("draft"))


def client_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fit of every valid lead against every active client profile."""
    cat = open_tables(spark, root)
    return client_fit_pairs(valid_payloads(cat), active_profiles(cat.client_profiles), "seq")


def best_client(spark: SparkSession, root: str) -> DataFrame:
    """Best active client per valid lead, or none below the minimum fit."""
    cat = open_tables(spark, root)
    leads = valid_payloads(cat).select("seq", "category", "city", "context", "budget")
    return _best_client(leads, active_profiles(cat.client_profiles), "seq").select(
        "seq", "matched_client_id", "client_fit")


def scored_payloads(cat: Catalog) -> DataFrame:
    return _score(valid_payloads(cat), active_profiles(cat.client_profiles), "seq")


def match_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Ordered plain-sentence reasons for each valid lead's chosen client."""
    cat = open_tables(spark, root)
    leads = valid_payloads(cat).select("seq", "category", "city", "context", "budget")
    return _score(leads, active_profiles(cat.client_profiles), "seq").select("seq", "match_reasons")


def score_leads(spark: SparkSession, root: str) -> DataFrame:
    """Full scoring of each valid lead."""
    cat = open_tables(spark, root)
    leads = valid_payloads(cat).select("seq", "category", "city", "context", "budget")
    return _score(leads, active_profiles(cat.client_profiles), "seq").select(
        "seq", "urgency", "urgency_label", "detected_intent", "spam_probability", "matched_client_id",
        "client_fit", "match_score", "priority", "workflow_state", "match_reasons", "explanation")


def client_match_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per active client: valid incoming leads it wins, high-priority wins, value and mean fit."""
    cat = open_tables(spark, root)
    active = active_profiles(cat.client_profiles)
    leads = valid_payloads(cat).select("seq", "category", "city", "context", "budget")
    won = (_score(leads, active, "seq").where(F.col("matched_client_id").isNotNull())
           .groupBy(F.col("matched_client_id").alias("client_id"))
           .agg(F.count("*").alias("won"), F.count_if(F.col("priority") == "High").alias("won_high"),
                F.sum("budget").alias("won_value"), F.avg("client_fit").alias("avg_fit")))
    return (active.select(F.col("id").alias("client_id")).join(won, "client_id", "left")
            .select("client_id", F.coalesce("won", F.lit(0)).cast("bigint").alias("won"),
                    F.coalesce("won_high", F.lit(0)).cast("bigint").alias("won_high"),
                    F.coalesce("won_value", F.lit(0)).cast("bigint").alias("won_value"), "avg_fit"))


def priority_worklist(spark: SparkSession, root: str) -> DataFrame:
    """The ten best valid, non-duplicate incoming leads, with their matched client."""
    cat = open_tables(spark, root)
    valid = dedup.with_dup_key(valid_payloads(cat).select("seq", "category", "city", "context", "budget"))
    stats = intake.key_stats(valid, cat.leads, "seq")
    fresh = (valid.join(stats, list(dedup.KEY), "left")
             .where(F.col("dup_of_lead").isNull() & (F.col("first_order") == F.col("seq")))
             .select("seq", "category", "city", "context", "budget"))
    scored = _score(fresh, active_profiles(cat.client_profiles), "seq")
    rank = F.when(F.col("priority") == "High", 0).when(F.col("priority") == "Medium", 1).otherwise(2)
    top = (scored.withColumn("_rank", rank).withColumn("_total", F.col("urgency") + F.col("client_fit"))
           .orderBy("_rank", F.desc("_total"), "seq").limit(10))
    w = Window.orderBy("_rank", F.desc("_total"), "seq")
    return top.select(F.row_number().over(w).cast("int").alias("position"), "seq", "priority", "urgency",
                      "client_fit", "matched_client_id", F.col("matched_client_name").alias("client_name"),
                      "category", "city")


def duplicate_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Most recent stored lead (and number of stored leads) with each valid lead's duplicate key."""
    cat = open_tables(spark, root)
    valid = dedup.with_dup_key(valid_payloads(cat).select("seq", "category", "city", "context", "budget"))
    hist = dedup.history_index(cat.leads)
    return (valid.join(hist, list(dedup.KEY), "left")
            .select("seq", F.col("dup_of_lead").alias("duplicate_of"),
                    F.coalesce("dup_matches", F.lit(0)).cast("bigint").alias("matches")))


def dedup_reject(spark: SparkSession, root: str) -> DataFrame:
    """Reject-mode dedup of valid leads against history and earlier valid leads of the run."""
    cat = open_tables(spark, root)
    valid = dedup.with_dup_key(valid_payloads(cat).select("seq", "category", "city", "context", "budget"))
    stats = intake.key_stats(valid, cat.leads, "seq")
    out = valid.join(stats, list(dedup.KEY), "left").select(
        "seq", F.col("dup_of_lead").alias("duplicate_of_lead"),
        F.when(F.col("first_order") < F.col("seq"), F.col("first_order")).alias("duplicate_of_seq"))
    return out.select("seq", (F.col("duplicate_of_lead").isNotNull() | F.col("duplicate_of_seq").isNotNull())
                      .alias("rejected"), "duplicate_of_lead", "duplicate_of_seq")


def dedup_flag(spark: SparkSession, root: str) -> DataFrame:
    """Form-mode duplicate probability (92 or 0) for valid form leads; no row is dropped."""
    cat = open_tables(spark, root)
    valid = dedup.with_dup_key(valid_payloads(cat).select("seq", "channel", "category", "city", "context",
                                                          "budget"))
    stats = intake.key_stats(valid, cat.leads, "seq")
    seen = F.col("dup_of_lead").isNotNull() | (F.col("first_order") < F.col("seq"))
    return (valid.where(F.col("channel") == "form").join(stats, list(dedup.KEY), "left")
            .select("seq", F.when(seen, 92).otherwise(0).cast("int").alias("duplicate_probability")))


def insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Idempotent load by exact context: inserted when no stored lead or earlier row has that context."""
    cat = open_tables(spark, root)
    valid = valid_payloads(cat).select("seq", "context")
    stored = cat.leads.select("context").distinct().withColumn("_stored", F.lit(True))
    first = valid.groupBy("context").agg(F.min("seq").alias("_first"))
    return (valid.join(first, "context").join(stored, "context", "left")
            .select("seq", (F.col("_stored").isNull() & (F.col("_first") == F.col("seq"))).alias("inserted")))


class JsonIntake:
    """The whole JSON intake of one folder: outcomes, lead rows, tasks, logs.

    ``payloads`` and ``leads`` take the place of the folder's own tables.
    """

    def __init__(self, spark: SparkSession, root: str, payloads: DataFrame | None = None, leads: DataFrame | None = None):
        cat = open_tables(spark, root)
        self.cat = cat
        leads = cat.leads if leads is None else leads
        incoming = normalized_payloads(cat, payloads)
        self.id_base = intake.max_stored_id(leads)
        self.outcomes = cut_lineage(intake.resolve_outcomes(incoming, leads, "seq", self.id_base), "outcomes")
        created = self.outcomes.where(F.col("outcome") == "created")
        scored = _score(created, active_profiles(cat.client_profiles), "seq")
        self.lead_rows = intake.build_lead_rows(scored, agent_names(cat.app_users))
        self.tasks = intake.task_rows(self.lead_rows)

    def result(self) -> DataFrame:
        """One outcome row per payload: created rows come from the lead rows, the rest as resolved."""
        created = self.lead_rows.select("seq", "outcome", "error", "lead_id", "category", "city", "budget",
                                        "priority", "matched_client_id", "match_score", "duplicate_probability",
                                        "status")
        others = self.outcomes.where(F.col("outcome") != "created").select(
            "seq", "outcome", "error", "lead_id",
            *[F.when(F.col("outcome") != "error", F.col(c)).alias(c) for c in ("category", "city", "budget")],
            F.lit(None).cast("string").alias("priority"), F.lit(None).cast("bigint").alias("matched_client_id"),
            F.lit(None).cast("int").alias("match_score"), F.lit(None).cast("int").alias("duplicate_probability"),
            F.lit(None).cast("string").alias("status"))
        return created.unionByName(others)


def json_lead_intake(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every distinct pushed payload: created (with new lead id), duplicate or error."""
    return JsonIntake(spark, root).result()


def build_leads(spark: SparkSession, root: str) -> DataFrame:
    """Full 33-column stored lead row for every lead created by JSON intake."""
    return JsonIntake(spark, root).lead_rows.select("seq", *intake.LEAD_COLUMNS)


def create_follow_up_tasks(spark: SparkSession, root: str) -> DataFrame:
    """One Open follow-up task per created lead."""
    t = JsonIntake(spark, root).tasks
    return t.select("seq", "client_id", "due_date", "task", F.col("task_owner").alias("owner"),
                    F.col("task_status").alias("status"), F.col("task_created_at").alias("created_at"))


def intake_events(spark: SparkSession, root: str) -> DataFrame:
    """Intake timeline rows of each created lead."""
    ev = intake.intake_event_rows(JsonIntake(spark, root).tasks, ["seq"])
    return ev.select("seq", "position", "event_type", "note", "actor", "created_at")


def audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """One lead.created audit row per created lead."""
    return intake.audit_rows(JsonIntake(spark, root).lead_rows, ["seq"])


def intake_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Automation run rows: six per created lead, one per rejected duplicate."""
    job = JsonIntake(spark, root)
    dups = job.outcomes.where(F.col("outcome") == "duplicate")
    return intake.run_log_rows(job.tasks, dups, ["seq"])


def lead_rescoring(spark: SparkSession, root: str) -> DataFrame:
    """Re-match and re-score every stored lead against the current active profiles."""
    cat = open_tables(spark, root)
    stored = cat.leads.select("id", "category", "city", "context", "budget",
                              F.col("matched_client_id").alias("_old_client"), F.col("priority").alias("_old_pri"))
    scored = _score(stored, active_profiles(cat.client_profiles), "id")
    changed = ~(F.col("matched_client_id").eqNullSafe(F.col("_old_client"))
                & F.col("priority").eqNullSafe(F.col("_old_pri")))
    return scored.select("id", "urgency", "urgency_label", "detected_intent", "spam_probability", "client_fit",
                         "matched_client_id", "match_score", "priority", "workflow_state",
                         changed.alias("changed"))
