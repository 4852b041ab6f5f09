"""Working sessions of operators, kept current as their commands arrive.

Each batch adds first and last time and number of its new commands for each operator and hour;
that is all that sessions need, since commands within an hour are always one session. Hours
that follow closely enough are joined when sessions are read. A late command adds to its hour
like any other, however late it is, and so corrects the sessions around it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from leadmill.operators.history import HOUR, micros
from leadmill.session import apply_runtime_conf, scratch_path
from leadmill.streaming.common import BATCH_BYTES, first_deliveries, read_batches, run_available, stream_table, write_batch

COMMANDS = "seq bigint, actor string, issued_at timestamp_ntz"
HOURS = "actor string, hour bigint, started_at timestamp_ntz, ended_at timestamp_ntz, commands bigint"


class SessionStream:
    """Sessions from the command log in ``root``, with progress, commands and hourly rows under ``state``."""

    def __init__(self, spark: SparkSession, root: str, state: str | None = None):
        apply_runtime_conf(spark)
        self.spark, self.root = spark, root
        self.state = state or scratch_path(spark, "session-stream")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(first_deliveries(self.spark, self.state, "commands", batch, batch_id), self.state, "commands", batch_id)
        new = read_batches(self.spark, self.state, "commands", COMMANDS, only=batch_id)
        hours = new.groupBy("actor", F.floor(micros("issued_at") / HOUR).alias("hour")).agg(
            F.min("issued_at").alias("started_at"), F.max("issued_at").alias("ended_at"), F.count("*").alias("commands"))
        write_batch(hours, self.state, "hours", batch_id)

    def run(self, max_bytes_per_batch: int = BATCH_BYTES) -> None:
        """Take in all commands that have arrived since the last run; one that is delivered again counts once."""
        source = stream_table(self.spark, self.root, "lead_commands", max_bytes_per_batch).select("seq", "actor", "issued_at")
        run_available(source, self.handle, os.path.join(self.state, "checkpoint"))

    def sessions(self) -> DataFrame:
        """Every session as it stands now: actor, started_at, ended_at, commands."""
        hours = read_batches(self.spark, self.state, "hours", HOURS).groupBy("actor", "hour").agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("commands").alias("commands"))
        in_order = Window.partitionBy("actor").orderBy("hour")  # a row for each hour, whatever the number of commands
        gap = micros("started_at") - micros(F.lag("ended_at").over(in_order))
        opened = hours.withColumn("opens", F.coalesce((gap > HOUR).cast("int"), F.lit(1)))
        return opened.withColumn("session", F.sum("opens").over(in_order)).groupBy("actor", "session").agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("commands").alias("commands")).drop("session")


def operator_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Run the session stream over everything available and return the sessions."""
    job = SessionStream(spark, root)
    job.run()
    return job.sessions()
