"""How leads move through the pipeline: conversions, transitions, response times and score checks."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from leadmill.functions.text import null_as_empty
from leadmill.operators import lifecycle as L
from leadmill.operators.keyed import prior_max
from leadmill.plans.exports import export_verdicts
from leadmill.session import scratch_path
from leadmill.sources.tables import Catalog, open_tables, read_commands

FIRST_ACTIONS = ("status", "assignment", "approval", "attachment")


def _hours(start: str, end: str) -> F.Column:
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    return (micros(end) - micros(start)) / 3_600_000_000


def agent_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per owner, leads that reached Converted through commands and the usual number of commands before."""
    cat = open_tables(spark, root)
    commands = L.well_formed(read_commands(spark, root, *L.LEAD_OPS))
    converted = (commands.where("op = 'status' and status = 'Converted'").groupBy("target_id").agg(F.min("seq").alias("at"))
                 .join(cat.leads.select(F.col("id").alias("target_id"), F.col("owner").alias("stored_owner")), "target_id"))
    # Summed up per lead and task before the shuffle that brings a lead's commands together.
    before = commands.join(converted.select("target_id", "at"), "target_id").where(F.col("seq") < F.col("at")).groupBy("target_id").agg(
        F.count("*").alias("n"), F.max(F.when(F.col("op") == "assign", F.struct("seq", null_as_empty("owner").alias("owner")))).alias("last"))
    return (converted.join(before, "target_id", "left").groupBy(F.coalesce("last.owner", "stored_owner").alias("owner"))
            .agg(F.count("*").alias("converted_leads"), F.median(F.coalesce("n", F.lit(0))).alias("median_commands")))


def stage_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Moves between statuses through the command log, and the usual time since a lead's previous move."""
    cat = open_tables(spark, root)
    written = F.when(F.col("op") == "approve", "Contacted").otherwise(F.col("status"))
    steps = L.well_formed(read_commands(spark, root, "status", "approve")).select("seq", "target_id", "issued_at", written.alias("to_status"))
    steps = steps.join(cat.leads.select(F.col("id").alias("target_id"), F.col("status").alias("stored_status")), "target_id")
    steps = prior_max(steps, ["target_id"], "seq", F.struct("seq", "to_status"), "_before")
    moves = steps.withColumn("from_status", F.coalesce("_before.to_status", "stored_status")).where("from_status != to_status").drop("_before")
    moves = prior_max(moves, ["target_id"], "seq", F.struct("seq", "issued_at"), "_last").withColumn("last_move", F.col("_last.issued_at"))
    return moves.groupBy("from_status", "to_status").agg(
        F.count("*").alias("moves"), F.count_distinct("target_id").alias("leads"), F.median(_hours("last_move", "issued_at")).alias("median_hours"))


def first_response_time(spark: SparkSession, root: str) -> DataFrame:
    """Per lead source, how long discovered leads wait for their first human action."""
    cat = open_tables(spark, root)
    found = cat.lead_events.where("event_type = 'discovered'").groupBy("lead_id").agg(F.min("created_at").alias("discovered"))
    found = found.join(cat.leads.select(F.col("id").alias("lead_id"), "source"), "lead_id")
    acted = (cat.lead_events.where(F.col("event_type").isin(*FIRST_ACTIONS)).select("lead_id", "created_at").join(found, "lead_id")
             .where("created_at >= discovered").groupBy("lead_id").agg(F.min("created_at").alias("acted")))
    waits = found.join(acted, "lead_id", "left").withColumn("hours", _hours("discovered", "acted"))
    return waits.groupBy("source").agg(F.count("*").alias("leads"), F.count("acted").alias("acted_on"), F.median("hours").alias("median_hours"),
                                       F.expr("percentile_disc(0.9) within group (order by hours)").alias("p90_hours"))


def score_validity(spark: SparkSession, root: str) -> DataFrame:
    """Per category, how often a converted lead has a higher score than an unfit one (ties count half)."""
    ended = open_tables(spark, root).leads.where("status in ('Converted', 'Not Fit')")
    by_score = ended.groupBy("category", (F.col("urgency") + F.col("client_fit")).alias("score")).agg(
        F.count_if(F.col("status") == "Converted").alias("good"), F.count_if(F.col("status") == "Not Fit").alias("bad"))
    # One row for each score that occurs: scores are small whole numbers.
    lower = F.coalesce(F.sum("bad").over(Window.partitionBy("category").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pairs = by_score.withColumn("won", F.col("good") * (lower + F.col("bad") / 2))
    both = F.sum("good") * F.sum("bad")
    return pairs.groupBy("category").agg(F.sum("good").alias("converted"), F.sum("bad").alias("not_fit"),
                                         F.when(both > 0, F.sum("won") / both).alias("separation"))


def export_access_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every logged export with the verdict of the export rule on it."""
    cat = open_tables(spark, root)
    exports = cat.audit_logs.where("action = 'export.generated'").select(
        "id", "actor", F.regexp_extract("detail", r"(?s)^Generated (.*) CSV\z", 1).alias("kind"), "created_at")
    return export_verdicts(exports, cat.app_users).select("id", "actor", "kind", "verdict", "created_at")


LINKS = (("leads", "matched_client_id", "id", "client_profiles"), ("follow_up_tasks", "client_id", "id", "client_profiles"),
         ("review_submissions", "client_id", "review_id", "client_profiles"), ("follow_up_tasks", "lead_id", "id", "leads"),
         ("lead_events", "lead_id", "id", "leads"))


def set_aside_broken(cat: Catalog, folder: str) -> None:
    """Write the rows of each table that name a missing client or lead to ``folder``/<table>.

    They keep all their columns; ``broken_links`` lists the columns at fault and the ids
    that were not found. The stored tables stay as they are.
    """
    for table in dict.fromkeys(link[0] for link in LINKS):
        rows, broken = getattr(cat, table), []
        for _, column, _, target in (link for link in LINKS if link[0] == table):
            known = getattr(cat, target).select(F.col("id").alias(f"_{column}"))
            rows = rows.join(known, F.col(column) == F.col(f"_{column}"), "left")
            broken.append(F.when(F.col(column).isNotNull() & F.col(f"_{column}").isNull(), F.struct(
                F.lit(column).alias("column_name"), F.col(column).alias("missing_id"))))
        rows = rows.withColumn("broken_links", F.array_compact(F.array(*broken))).where(F.size("broken_links") > 0)
        rows.drop(*[f"_{link[1]}" for link in LINKS]).write.parquet(os.path.join(folder, table))


def broken_references(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stored rows that name a client or lead which doesn't exist.

    The rows themselves are set aside in ``folder``, a new one of the checkpoint folder if not given.
    """
    folder = folder or scratch_path(spark, "broken-rows")
    set_aside_broken(open_tables(spark, root), folder)
    found = [spark.read.parquet(os.path.join(folder, table)).select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("row_id"), F.inline("broken_links"))
             for table, key in dict.fromkeys((link[0], link[2]) for link in LINKS)]
    return reduce(DataFrame.unionByName, found).select("table_name", "column_name", "row_id", "missing_id")
