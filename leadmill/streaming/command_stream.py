"""Continuous application of lifecycle commands, keeping a lead snapshot current.

Each micro-batch takes the commands not applied before (a redelivered seq applies
once), validates them, and folds the accepted ones into the snapshot left by the
previous batch: last-writer-wins fields keep the command with the highest seq, and the
notes fold continues from the previous batch's notes, so the result after all batches
equals applying the whole log at once. Timeline, audit and reject rows are appended
per batch, idempotently.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadmill.operators import lifecycle as L
from leadmill.session import apply_runtime_conf, scratch_path
from leadmill.sources.tables import read_table
from leadmill.streaming.common import BATCH_BYTES, first_deliveries, latest_batch, run_available, stream_table, write_batch

SNAPSHOT_COLUMNS = ("id", "status", "notes", "owner", "outreach_status", "workflow_state", "next_action",
                    "attachment_name", "attachment_path", "attachment_type", "updated_at")
TASK_COLUMNS = ("id", "lead_id", "owner", "status", "due_date", "first_close_seq")


class CommandStream:
    def __init__(self, spark: SparkSession, root: str, state: str | None = None):
        apply_runtime_conf(spark)
        self.spark = spark
        self.root = root
        self.state = state or scratch_path(spark, "command-stream")
        self.stored = read_table(spark, root, "leads")

    def _latest(self, name: str, batch_id: int) -> DataFrame | None:
        return latest_batch(self.spark, self.state, name, batch_id)

    def _snapshot_before(self, batch_id: int) -> DataFrame:
        latest = self._latest("snapshot", batch_id)
        return latest if latest is not None else self.stored.select(*SNAPSHOT_COLUMNS)

    def _tasks_before(self, batch_id: int) -> DataFrame:
        latest = self._latest("tasks", batch_id)
        if latest is not None:
            return latest
        return (read_table(self.spark, self.root, "follow_up_tasks")
                .select("id", "lead_id", "owner", "status", "due_date",
                        F.lit(None).cast("bigint").alias("first_close_seq")))

    def _next_tasks(self, tasks: DataFrame, acc: DataFrame) -> DataFrame:
        """Task state after this batch: closes, due dates and owners before each task's first close.

        A task closed by an earlier batch has status 'Closed', so later assignments leave it alone.
        """
        current = tasks.withColumnRenamed("first_close_seq", "_prev_close")
        owners = L.task_owners(current.drop("_prev_close"), self.stored, acc).select(
            F.col("task_id").alias("id"), F.col("task_owner").alias("_owner"))
        closes = L.close_fold(acc).select(F.col("task_id").alias("id"), F.col("first_close_seq").alias("_batch_close"))
        sched = L.schedule_fold(acc).withColumnRenamed("task_id", "id")
        out = current.join(owners, "id", "left").join(closes, "id", "left").join(sched, "id", "left")
        return out.select(
            "id", "lead_id", F.coalesce("_owner", "owner").alias("owner"),
            F.when(F.col("_batch_close").isNotNull(), F.lit("Closed")).otherwise(F.col("status")).alias("status"),
            F.coalesce("f_due_date", "due_date").alias("due_date"),
            F.coalesce("_prev_close", "_batch_close").alias("first_close_seq"))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        commands = first_deliveries(spark, self.state, "seen", batch, batch_id).persist()
        checked = L.validate_commands(commands, self.stored)
        acc = checked.where(F.col("reason").isNull()).drop("reason")
        snapshot = L.apply_to_leads(self._snapshot_before(batch_id), acc).select(
            "id", *[F.col(f"new_{c}").alias(c) for c in SNAPSHOT_COLUMNS if c != "id"])
        tasks = read_table(spark, self.root, "follow_up_tasks")
        write_batch(self._next_tasks(self._tasks_before(batch_id), acc), self.state, "tasks", batch_id)
        write_batch(checked.where(F.col("reason").isNotNull()).select("seq", "op", "target_id", "reason"),
                    self.state, "rejects", batch_id)
        write_batch(L.lifecycle_event_rows(acc, tasks), self.state, "events", batch_id)
        write_batch(L.lifecycle_audit_rows(acc), self.state, "audit", batch_id)
        write_batch(snapshot, self.state, "snapshot", batch_id)
        write_batch(commands.select("seq"), self.state, "seen", batch_id)
        commands.unpersist()

    def run(self, max_bytes_per_batch: int = BATCH_BYTES) -> None:
        source = stream_table(self.spark, self.root, "lead_commands", max_bytes_per_batch)
        run_available(source, self.handle, os.path.join(self.state, "checkpoint"))

    def snapshot(self) -> DataFrame:
        return self._snapshot_before(1 << 62)

    def task_snapshot(self) -> DataFrame:
        return self._tasks_before(1 << 62)


def stream_command_apply(spark: SparkSession, root: str) -> DataFrame:
    """Run the command stream over everything available and return the final lead snapshot."""
    job = CommandStream(spark, root)
    job.run()
    return job.snapshot().select("id", "status", "notes", "owner", "outreach_status", "workflow_state",
                                 "next_action", "attachment_name", "updated_at")
