"""Continuous duplicate rejection with state that is kept by duplicate key.

For every key the stream remembers the highest stored lead and the earliest payload that
had it. A batch only touches the keys that it brings, so its cost doesn't grow with what
came before, and nothing is ever forgotten. Stored leads are loaded once, when the stream
first starts.

Files may arrive in any order. If a payload turns up that is earlier than the one kept so
far, it takes its place, and the other gets a new decision.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from leadmill.operators import dedup
from leadmill.session import apply_runtime_conf, scratch_path, ship_package
from leadmill.sources.payloads import normalize_payloads, validation_error
from leadmill.sources.tables import read_table
from leadmill.streaming.common import BATCH_BYTES, read_batches, run_available, stream_table, write_batch

DECISIONS = "key string, seq bigint, duplicate_of_lead bigint, duplicate_of_seq bigint"
# State of this size lives on disk, with changes saved to the checkpoint folder.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def key_digest() -> F.Column:
    """One short value for each duplicate key, from the columns that ``with_dup_key`` adds."""
    return F.sha2(F.to_json(F.struct(*dedup.KEY)), 256)


class FirstArrivals(StatefulProcessor):
    """Decides each payload of a key; its state is the stored lead and the earliest payload."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.known = handle.getValueState("known", "lead bigint, seq bigint")

    def handleInitialState(self, key, initialState: Row, timerValues) -> None:
        self.known.update((initialState.lead, None))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        lead, kept = self.known.get() if self.known.exists() else (None, None)
        seqs = array("q", (r.seq for r in rows))
        first = min(seqs) if kept is None else min(kept, *seqs)
        if first != kept:
            self.known.update((lead, first))
            if kept is not None:
                yield Row(key=key[0], seq=kept, duplicate_of_lead=lead, duplicate_of_seq=first)
        for seq in seqs:
            yield Row(key=key[0], seq=seq, duplicate_of_lead=lead, duplicate_of_seq=first if first < seq else None)

    def close(self) -> None:
        pass


class DedupStream:
    """Duplicate rejection of pushed payloads against stored leads and all earlier payloads."""

    def __init__(self, spark: SparkSession, root: str, state: str | None = None):
        apply_runtime_conf(spark)
        ship_package(spark)
        self.spark, self.root = spark, root
        self.state = state or scratch_path(spark, "dedup-stream")

    def decisions(self, payloads: DataFrame) -> DataFrame:
        """A decision for each valid payload of a stream, and a new one for each that an earlier payload replaces."""
        valid = dedup.with_dup_key(normalize_payloads(payloads).withColumn("error", validation_error()).where("error IS NULL"))
        stored = dedup.history_index(read_table(self.spark, self.root, "leads")).select(key_digest().alias("key"), F.col("dup_of_lead").alias("lead"))
        return valid.select(key_digest().alias("key"), "seq").groupBy("key").transformWithState(
            FirstArrivals(), DECISIONS, "Update", "None", stored.groupBy("key"))

    def run(self, max_bytes_per_batch: int = BATCH_BYTES) -> None:
        """Decide everything that has arrived since the last run."""
        self.spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
        source = stream_table(self.spark, self.root, "intake_payloads", max_bytes_per_batch)
        run_available(self.decisions(source), lambda df, batch_id: write_batch(df, self.state, "decisions", batch_id),
                      os.path.join(self.state, "checkpoint"), "update")

    def results(self) -> DataFrame:
        """The decisions as they stand now, one for each payload."""
        made = read_batches(self.spark, self.state, "decisions", DECISIONS)
        first = made.groupBy("key").agg(F.min("seq").alias("first"))
        rows = made.dropDuplicates(["seq"]).join(first, "key").withColumn("duplicate_of_seq", F.when(F.col("first") < F.col("seq"), F.col("first")))
        repeats = F.col("duplicate_of_lead").isNotNull() | F.col("duplicate_of_seq").isNotNull()
        return rows.select("seq", repeats.alias("rejected"), "duplicate_of_lead", "duplicate_of_seq")


def stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Run the dedup stream over everything available and return its decisions."""
    job = DedupStream(spark, root)
    job.run()
    return job.results()
