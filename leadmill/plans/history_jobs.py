"""Jobs that look back over the command log: histories of leads, open tasks, repeat requests and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadmill.operators import activity, history, lifecycle as L
from leadmill.session import cut_lineage
from leadmill.sources.tables import open_tables, read_commands


def lead_history(spark: SparkSession, root: str) -> DataFrame:
    """Status and owner of every lead over time, with the command that started each period."""
    commands = L.well_formed(read_commands(spark, root, "status", "approve", "assign"))
    return history.lead_periods(open_tables(spark, root).leads, commands)


def status_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Leads and their value in each status at the end of every month."""
    commands = L.well_formed(read_commands(spark, root, "status", "approve"))
    return history.month_end_counts(open_tables(spark, root).leads, commands)


def peak_open_tasks(spark: SparkSession, root: str) -> DataFrame:
    """The highest number of follow-up tasks each owner had open at one moment, and when that was first."""
    cat = open_tables(spark, root)
    # Only assignments of leads that exist are accepted, so tasks of missing leads keep their owner.
    commands = L.accepted(read_commands(spark, root, "assign", "close"), cat.leads)
    found = history.peaks(cut_lineage(history.open_times(cat.follow_up_tasks, commands), "open-times"))
    return found.select("owner", F.col("peak").alias("peak_tasks"), F.timestamp_micros("at").cast("timestamp_ntz").alias("peak_at"))


def repeat_requests(spark: SparkSession, root: str) -> DataFrame:
    """Leads whose contact asked for the same kind of service in the 30 days before, with the latest earlier lead."""
    return history.earlier_requests(open_tables(spark, root).leads)


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """A summary of the leads of each source that were worked on each day, to be kept and combined."""
    commands = L.well_formed(read_commands(spark, root, *L.LEAD_OPS))
    sources = open_tables(spark, root).leads.select(F.col("id").alias("lead_id"), "source")
    actions = commands.select(F.col("target_id").alias("lead_id"), F.to_date("issued_at").alias("day")).distinct()
    return activity.summarise(actions.join(sources, "lead_id"))


def active_leads(spark: SparkSession, root: str) -> DataFrame:
    """About how many different leads of each source were worked on in the 30 days up to each day."""
    return activity.active_until_each_day(cut_lineage(daily_activity(spark, root), "daily-activity"))
