"""Profiles and operator accounts as stored: trimming, defaults, compiled term lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from leadmill.functions import rules as R
from leadmill.functions.text import split_terms, strip_ws

_TEXT_DEFAULT_EMPTY = ("contact_email", "notes", "target_customer", "target_industries",
                       "preferred_lead_types", "qualification_rules")
CLIENT_COLUMNS = ("id", "name", "category", "city", "service_area", "min_budget", "max_budget",
                  "contact_email", "notes", "services", "target_customer", "target_industries",
                  "service_categories", "keywords", "negative_keywords", "preferred_lead_types",
                  "outreach_preferences", "qualification_rules", "status")


def normalize_clients(profiles: DataFrame) -> DataFrame:
    """Stored client profiles: trimmed text; NULL (absent) fields take their defaults; '' is kept."""
    category = strip_ws("category")
    cols = {
        "id": F.col("id"),
        "name": strip_ws("name"),
        "category": category,
        "city": strip_ws("city"),
        "service_area": strip_ws("service_area"),
        "min_budget": F.coalesce("min_budget", F.lit(0).cast("bigint")),
        "max_budget": F.coalesce("max_budget", F.lit(0).cast("bigint")),
        "services": F.coalesce(strip_ws("services"), category),
        "service_categories": F.coalesce(strip_ws("service_categories"), category),
        "keywords": F.coalesce(strip_ws("keywords"), category),
        "negative_keywords": F.coalesce(strip_ws("negative_keywords"), F.lit(R.DEFAULT_NEGATIVE_KEYWORDS)),
        "outreach_preferences": F.coalesce(strip_ws("outreach_preferences"),
                                           F.lit(R.DEFAULT_OUTREACH_PREFERENCES)),
        "status": F.coalesce("status", F.lit(R.DEFAULT_CLIENT_STATUS)),
    }
    for c in _TEXT_DEFAULT_EMPTY:
        cols[c] = F.coalesce(strip_ws(c), F.lit(""))
    return profiles.select(*[cols[c].alias(c) for c in CLIENT_COLUMNS])


def profile_terms(normalized: DataFrame) -> DataFrame:
    """Lower-case term arrays compiled from the normalized term lists."""
    return normalized.select(
        "id",
        split_terms("service_categories").alias("category_terms"),
        split_terms("services").alias("service_terms"),
        split_terms("keywords").alias("keyword_terms"),
        split_terms("negative_keywords").alias("negative_terms"),
    )


def matchable_profiles(profiles: DataFrame) -> DataFrame:
    """Normalized profiles with compiled terms and an ``active`` flag (status exactly 'active')."""
    norm = normalize_clients(profiles)
    return (norm.select("*",
                        split_terms("service_categories").alias("category_terms"),
                        split_terms("services").alias("service_terms"),
                        split_terms("keywords").alias("keyword_terms"),
                        split_terms("negative_keywords").alias("negative_terms"))
            .withColumn("active", F.col("status") == R.DEFAULT_CLIENT_STATUS))


def active_profiles(profiles: DataFrame) -> DataFrame:
    return matchable_profiles(profiles).where("active")


def client_names(profiles: DataFrame) -> DataFrame:
    """(client_id, client_name, client_contact_email): the small lookup used by views and exports."""
    return profiles.select(F.col("id").alias("client_id"), strip_ws("name").alias("client_name"),
                           F.coalesce(strip_ws("contact_email"), F.lit("")).alias("client_contact_email"))


def load_users(users: DataFrame) -> DataFrame:
    """Operator accounts with normalized email, role and name, and a load outcome.

    'invalid role' for roles outside admin, manager, agent; else 'duplicate email' when a
    lower id with a valid role has the same normalized email; else 'loaded'.
    """
    norm = users.select(
        "id", F.lower(strip_ws("email")).alias("email"), strip_ws("name").alias("name"),
        F.lower(strip_ws("role")).alias("role"), "active", "created_at")
    valid = F.col("role").isin(*R.ROLES)
    first_valid = (norm.where(valid).groupBy("email").agg(F.min("id").alias("_first_id")))
    return (norm.join(first_valid, "email", "left")
            .withColumn("outcome", F.when(~valid, "invalid role")
                        .when(F.col("_first_id") < F.col("id"), "duplicate email")
                        .otherwise("loaded"))
            .drop("_first_id"))


def agent_names(users: DataFrame) -> DataFrame:
    """Distinct trimmed names of users whose trimmed, lower-cased role is agent."""
    return (users.where(F.lower(strip_ws("role")) == "agent")
            .select(strip_ws("name").alias("agent_name")).distinct())
