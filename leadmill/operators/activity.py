"""Different leads worked on in any period, estimated from small daily summaries.

A summary (a HyperLogLog sketch of a few kilobytes) of one source and day can be combined
with others without counting a lead twice. So a new day, or late commands of an old one, only
add summaries, and the log of other days is never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# 2^12 registers: a standard error of 1.6 %.
PRECISION = 12


def summarise(actions: DataFrame) -> DataFrame:
    """Rows of source, day and leads (a summary) from actions with source, day and lead_id."""
    return actions.groupBy("source", "day").agg(F.hll_sketch_agg("lead_id", PRECISION).alias("leads"))


def combine(*summaries: DataFrame) -> DataFrame:
    """Several tables of summaries as one, for instance an older one and that of commands that arrived since."""
    rows = summaries[0]
    for more in summaries[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy("source", "day").agg(F.hll_union_agg("leads").alias("leads"))


def active_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Different leads of each source with an action from day ``first`` to day ``last``."""
    chosen = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return chosen.groupBy("source").agg(F.hll_sketch_estimate(F.hll_union_agg("leads")).alias("active_leads"))


def active_until_each_day(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For each source and day with an action, the different leads of that day and the ``days`` - 1 before it."""
    reached = summaries.select("source", "leads", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_after"), F.col("day").alias("_day"))
    reached = reached.select("source", "leads", F.date_add("_day", F.col("_after")).alias("day")).join(summaries.select("source", "day").distinct(), ["source", "day"], "left_semi")
    return reached.groupBy("source", "day").agg(F.hll_sketch_estimate(F.hll_union_agg("leads")).alias("active_leads"))
