"""Duplicate detection under the intake key (lower category, city, context; budget).

History is reduced to one row per key (max id, count) with a partial aggregate before
any shuffle, then equi-joined to incoming rows; adaptive execution splits a skewed key.
The first arrival per key inside a run is a min aggregate, not a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

KEY = ("_kcat", "_kcity", "_kctx", "_kbudget")


def with_dup_key(df: DataFrame) -> DataFrame:
    return (df.withColumn("_kcat", F.lower("category")).withColumn("_kcity", F.lower("city"))
            .withColumn("_kctx", F.lower("context")).withColumn("_kbudget", F.col("budget").cast("bigint")))


def drop_dup_key(df: DataFrame) -> DataFrame:
    return df.drop(*KEY)


def history_index(leads: DataFrame) -> DataFrame:
    """One row per stored duplicate key: highest id and number of stored leads."""
    return (with_dup_key(leads.select("id", "category", "city", "context", "budget"))
            .groupBy(*KEY).agg(F.max("id").alias("dup_of_lead"), F.count("*").alias("dup_matches")))


def first_per_key(df: DataFrame, order: Column | str, out: str) -> DataFrame:
    """Smallest order value per duplicate key of ``df`` (which carries the key columns)."""
    order = F.col(order) if isinstance(order, str) else order
    return df.groupBy(*KEY).agg(F.min(order).alias(out))


def duplicate_clusters(leads: DataFrame) -> DataFrame:
    """Stored duplicate keys shared by two or more leads, with their lead ids ascending."""
    keyed = with_dup_key(leads.select("id", "category", "city", "context", "budget"))
    return (keyed.groupBy(*KEY)
            .agg(F.count("*").alias("lead_count"), F.min("id").alias("first_id"), F.max("id").alias("last_id"),
                 F.sort_array(F.collect_list("id")).alias("lead_ids"))
            .where(F.col("lead_count") >= 2)
            .select(F.col("_kcat").alias("category_key"), F.col("_kcity").alias("city_key"),
                    F.col("_kctx").alias("context_key"), F.col("_kbudget").alias("budget"),
                    "lead_count", "first_id", "last_id", "lead_ids"))
