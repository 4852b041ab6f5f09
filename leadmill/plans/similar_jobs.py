"""Jobs that find leads which say nearly the same in other words or with another budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadmill.operators.ordering import with_position
from leadmill.operators.similar import near_matches, similar_pairs
from leadmill.plans.intake_jobs import valid_payloads
from leadmill.sources.tables import open_tables


def reworded_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Incoming leads that repeat a stored one in slightly other words, each with the most similar stored lead."""
    cat = open_tables(spark, root)
    return near_matches(valid_payloads(cat), cat.leads, "seq")


def reworded_duplicates_review(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of stored leads that say nearly the same, the most alike first, with both texts to compare."""
    leads = open_tables(spark, root).leads
    pairs = with_position(similar_pairs(leads), [F.col("similarity").desc(), F.col("lead_id"), F.col("other_id")])
    texts = lambda key, text: leads.select(F.col("id").alias(key), F.col("context").alias(text))
    return pairs.join(texts("lead_id", "context"), "lead_id").join(texts("other_id", "other_context"), "other_id").select(
        "position", "lead_id", "other_id", "similarity", "context", "other_context")
