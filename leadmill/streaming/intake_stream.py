"""Continuous JSON lead intake: the batch intake run on each micro-batch.

Duplicate detection covers stored leads and every payload of earlier batches, with no time
bound. New lead ids are ``base + seq`` with ``base`` fixed when the stream first starts
(kept in the state folder), so ids do not depend on how the stream is cut into batches. A
seq already processed by an earlier batch is skipped.

Files may arrive in any order. A payload that is earlier than processed ones with the same
duplicate key changes what becomes of these, so they are decided again. Every output row
carries its batch, and readers take what the latest decision on a payload wrote: a lead that
turns out to repeat a late payload is withdrawn together with its task and log rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadmill.operators import dedup, intake
from leadmill.operators.prepare import active_profiles, agent_names
from leadmill.operators.scoring import score_leads
from leadmill.session import apply_runtime_conf, cut_lineage, scratch_path
from leadmill.sources.payloads import normalize_payloads, validation_error
from leadmill.sources.tables import read_table
from leadmill.streaming.common import BATCH_BYTES, committed_batches, first_deliveries, path_exists, read_batches, run_available, stream_table, write_batch
from leadmill.streaming.dedup_stream import key_digest

OUTCOME_DDL = ("seq bigint, channel string, outcome string, error string, lead_id bigint, category string, "
               "city string, budget bigint, priority string, matched_client_id bigint, match_score int, "
               "duplicate_probability int, status string, batch_id bigint")
COUNTS_DDL = ("channel string, deliveries bigint, created bigint, duplicates bigint, errors bigint, "
              "created_value bigint, high_priority bigint")


def _id_base(spark: SparkSession, state: str, stored: DataFrame) -> int:
    """The id base of this stream, fixed on its first start and kept in the state folder."""
    path = os.path.join(state, "meta")
    if path_exists(spark, path):
        return int(spark.read.parquet(path).first()["id_base"])
    base = intake.max_stored_id(stored)
    spark.createDataFrame([(base,)], "id_base bigint").write.parquet(path)
    return base


class IntakeStream:
    """Micro-batch intake of pushed payloads with its side outputs under ``state``."""

    def __init__(self, spark: SparkSession, root: str, state: str | None = None):
        apply_runtime_conf(spark)
        self.spark = spark
        self.root = root
        self.state = state or scratch_path(spark, "intake-stream")
        self.stored = read_table(spark, root, "leads")
        self.id_base = _id_base(spark, self.state, self.stored)

    def _to_decide(self, fresh: DataFrame, batch_id: int) -> DataFrame:
        """New payloads and earlier ones with the same keys; ``decide`` marks the new ones and those they come before."""
        earlier = read_batches(self.spark, self.state, "payloads", fresh.schema, before=batch_id)
        first = fresh.where("key IS NOT NULL").groupBy("key").agg(F.min("seq").alias("_first"))
        related = earlier.join(first, "key").withColumn("decide", F.col("seq") > F.col("_first")).drop("_first")
        return fresh.withColumn("decide", F.lit(True)).unionByName(related)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        checked = normalize_payloads(first_deliveries(spark, self.state, "payloads", batch, batch_id)).withColumn("error", validation_error())
        fresh = dedup.drop_dup_key(dedup.with_dup_key(checked).withColumn("key", F.when(F.col("error").isNull(), key_digest())))
        write_batch(fresh, self.state, "payloads", batch_id)
        fresh = read_batches(spark, self.state, "payloads", fresh.schema, only=batch_id)
        incoming = cut_lineage(self._to_decide(fresh, batch_id), "payloads-to-decide")
        outcomes = intake.resolve_outcomes(incoming, self.stored, "seq", self.id_base).where("decide").drop("decide", "key").persist()
        profiles = read_table(spark, self.root, "client_profiles")
        users = read_table(spark, self.root, "app_users")
        created = outcomes.where(F.col("outcome") == "created")
        lead_rows = intake.build_lead_rows(score_leads(created, active_profiles(profiles), "seq"),
                                           agent_names(users)).persist()
        tasks = intake.task_rows(lead_rows)
        created_rows = lead_rows.select("seq", "channel", "outcome", "error", "lead_id", "category", "city", "budget",
                                        "priority", "matched_client_id", "match_score", "duplicate_probability",
                                        "status")
        others = outcomes.where(F.col("outcome") != "created").select(
            "seq", "channel", "outcome", "error", "lead_id",
            *[F.when(F.col("outcome") != "error", F.col(c)).alias(c) for c in ("category", "city", "budget")],
            F.lit(None).cast("string").alias("priority"), F.lit(None).cast("bigint").alias("matched_client_id"),
            F.lit(None).cast("int").alias("match_score"), F.lit(None).cast("int").alias("duplicate_probability"),
            F.lit(None).cast("string").alias("status"))
        result = created_rows.unionByName(others).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        duplicates = outcomes.where(F.col("outcome") == "duplicate")
        for name, rows in {
                "leads": lead_rows.select("seq", *intake.LEAD_COLUMNS),
                "tasks": tasks.select("seq", F.col("task_id").alias("id"), F.col("lead_id"), "client_id", "due_date",
                                      "task", F.col("task_owner").alias("owner"), F.col("task_status").alias("status"),
                                      F.col("task_created_at").alias("created_at")),
                "events": intake.intake_event_rows(tasks, ["seq"]), "audit": intake.audit_rows(lead_rows, ["seq"]),
                "runs": intake.run_log_rows(tasks, duplicates, ["seq"])}.items():
            write_batch(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), self.state, name, batch_id)
        withdrawn = self.outcomes(before=batch_id).join(incoming.where("decide").select("seq"), "seq", "left_semi")
        write_batch(_counted(result, 1).unionByName(_counted(withdrawn, -1)), self.state, "counts", batch_id)
        write_batch(result, self.state, "outcomes", batch_id)
        outcomes.unpersist()
        lead_rows.unpersist()

    def run(self, max_bytes_per_batch: int = BATCH_BYTES) -> None:
        source = stream_table(self.spark, self.root, "intake_payloads", max_bytes_per_batch)
        run_available(source, self.handle, os.path.join(self.state, "checkpoint"))

    def outcomes(self, before: int | None = None) -> DataFrame:
        """What has become of each payload, by the latest decision on it (of batches before ``before``, if given)."""
        made = read_batches(self.spark, self.state, "outcomes", OUTCOME_DDL, before=before)
        latest = made.groupBy("seq").agg(F.max("batch_id").alias("batch_id"))
        return made.join(latest, ["seq", "batch_id"], "left_semi").drop("batch_id")

    def rows(self, name: str) -> DataFrame | None:
        """The leads, tasks, events, audit or runs of all payloads as they stand now; None before the first batch."""
        if not committed_batches(self.spark, self.state, name):
            return None
        latest = read_batches(self.spark, self.state, "outcomes", OUTCOME_DDL).groupBy("seq").agg(F.max("batch_id").alias("batch_id"))
        return read_batches(self.spark, self.state, name, "seq bigint").join(latest, ["seq", "batch_id"], "left_semi").drop("batch_id")

    def counts(self) -> DataFrame:
        """Deliveries, outcomes and created value of each channel, kept up to date by what each batch changes."""
        per_batch = read_batches(self.spark, self.state, "counts", COUNTS_DDL)
        return per_batch.groupBy("channel").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS])


COUNTS = ("deliveries", "created", "duplicates", "errors", "created_value", "high_priority")


def _counted(outcomes: DataFrame, sign: int) -> DataFrame:
    """Counts of outcomes for each channel, negative for outcomes that no longer hold."""
    created = F.col("outcome") == "created"
    counts = outcomes.groupBy("channel").agg(
        F.count("*").alias("deliveries"), F.count_if(created).alias("created"),
            F.count_if(F.col("outcome") == "duplicate").alias("duplicates"),
            F.count_if(F.col("outcome") == "error").alias("errors"),
            F.coalesce(F.sum(F.when(created, F.col("budget"))), F.lit(0)).cast("bigint").alias("created_value"),
            F.count_if(created & (F.col("priority") == "High")).alias("high_priority"))
    return counts.select("channel", *[(F.col(c) * sign).alias(c) for c in COUNTS])


def stream_lead_intake(spark: SparkSession, root: str) -> DataFrame:
    """Run the intake stream over everything available and return its outcomes."""
    job = IntakeStream(spark, root)
    job.run()
    return job.outcomes().drop("channel")


def stream_intake_counts(spark: SparkSession, root: str) -> DataFrame:
    """Run the intake stream and return its per-channel running counters."""
    job = IntakeStream(spark, root)
    job.run()
    return job.counts()
