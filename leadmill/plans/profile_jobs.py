"""Client profiles, operator accounts, reviews and stored-lead maintenance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadmill.functions import rules as R
from leadmill.functions import text as T
from leadmill.operators import dedup
from leadmill.operators.conform import conform_leads
from leadmill.operators.ordering import with_position
from leadmill.operators.prepare import (CLIENT_COLUMNS, client_names, load_users, matchable_profiles,
                                        normalize_clients as _normalize_clients, profile_terms as _profile_terms)
from leadmill.sources.tables import Catalog, open_tables


def normalize_clients(spark: SparkSession, root: str) -> DataFrame:
    """Submitted client profiles as stored: trimmed, defaults for absent fields."""
    return _normalize_clients(open_tables(spark, root).client_profiles)


def profile_terms(spark: SparkSession, root: str) -> DataFrame:
    """Compiled lower-case term arrays of every profile."""
    return _profile_terms(_normalize_clients(open_tables(spark, root).client_profiles))


def client_profile_load(spark: SparkSession, root: str) -> DataFrame:
    """Matchable profiles: normalized values, compiled terms and the active flag."""
    p = matchable_profiles(open_tables(spark, root).client_profiles)
    return p.select("id", "name", "category", "city", "service_area", "min_budget", "max_budget", "contact_email",
                    "status", "active", "category_terms", "service_terms", "keyword_terms", "negative_terms")


def client_audit_rows(loaded: DataFrame, already_loaded_ids: DataFrame | None = None) -> DataFrame:
    """One client.created audit row per newly loaded client (ids already loaded log nothing)."""
    new = loaded if already_loaded_ids is None else loaded.join(already_loaded_ids, "id", "left_anti")
    return new.select(F.lit("system").alias("actor"), F.lit("client.created").alias("action"),
                      F.lit("client").alias("entity_type"), F.col("id").alias("entity_id"),
                      F.concat(F.lit("Created client "), F.col("name")).alias("detail"))


def user_account_load(spark: SparkSession, root: str) -> DataFrame:
    """Operator accounts with normalized email, role and name and their load outcome."""
    return load_users(open_tables(spark, root).app_users).select("id", "email", "name", "role", "active", "outcome")


def user_audit_rows(users: DataFrame) -> DataFrame:
    """One user.created audit row per loaded user."""
    return users.where(F.col("outcome") == "loaded").select(
        F.lit("system").alias("actor"), F.lit("user.created").alias("action"), F.lit("user").alias("entity_type"),
        F.col("id").alias("entity_id"),
        F.concat(F.lit("Created "), F.col("role"), F.lit(" user "), F.col("email")).alias("detail"))


def review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment of every review with a rating."""
    r = open_tables(spark, root).review_submissions.where(F.col("rating").isNotNull())
    return r.select("review_id", "rating", T.review_sentiment("rating", "text").alias("sentiment"))


REVIEW_SENTIMENT_SQL = """
SELECT review_id, rating,
       CASE WHEN rating <= 2 OR lower(text) LIKE '%slow%' OR lower(text) LIKE '%bad%' OR lower(text) LIKE '%poor%'
                 OR lower(text) LIKE '%confusing%' THEN 'negative'
            WHEN rating = 3 THEN 'neutral' ELSE 'positive' END AS sentiment
FROM review_submissions WHERE rating IS NOT NULL
"""


def _reviews(cat: Catalog) -> DataFrame:
    clients = cat.client_profiles.select(F.col("id").alias("_cid"), F.lit(True).alias("_known"))
    r = cat.review_submissions.join(clients, F.col("client_id") == F.col("_cid"), "left")
    drafted = F.col("rating").isNotNull() & F.col("_known").isNotNull()
    sentiment = T.review_sentiment("rating", "text")
    return r.select(
        "review_id", "client_id", "rating", F.when(drafted, "drafted").otherwise("rejected").alias("outcome"),
        F.when(drafted, sentiment).alias("sentiment"), F.when(drafted, T.review_reply(sentiment)).alias("response_draft"),
        F.when(drafted, sentiment == "negative").alias("attention_required"),
        F.when(drafted, F.coalesce("source", F.lit(R.DEFAULT_REVIEW_SOURCE))).alias("source"), "submitted_at")


def review_response_load(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment, reply draft and attention flag of every review; unusable ones rejected."""
    return _reviews(open_tables(spark, root)).drop("submitted_at")


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    """Drafted reviews, those needing attention first, then lowest rating, then id."""
    cat = open_tables(spark, root)
    names = client_names(cat.client_profiles).select("client_id", "client_name")
    r = _reviews(cat).where(F.col("outcome") == "drafted").join(names, "client_id", "left")
    ranked = with_position(r, [F.col("attention_required").desc(), F.col("rating"), F.col("review_id")])
    return ranked.select("position", "review_id", "client_name", "rating", "sentiment", "attention_required")


def duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Groups of stored leads sharing the intake duplicate key."""
    return dedup.duplicate_clusters(open_tables(spark, root).leads)


DUPLICATE_CLUSTERS_SQL = """
SELECT lower(category) AS category_key, lower(city) AS city_key, lower(context) AS context_key, budget,
       count(*) AS lead_count, min(id) AS first_id, max(id) AS last_id, list(id ORDER BY id) AS lead_ids
FROM leads GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

OLDER_SNAPSHOT_MISSING = ("owner", "source_url", "raw_source_text", "detected_intent", "urgency_label",
                          "estimated_value", "contact_info", "match_score", "match_reasons", "workflow_state",
                          "duplicate_probability", "spam_probability")


def snapshot_schema_conform(spark: SparkSession, root: str) -> DataFrame:
    """A snapshot lacking later columns, lifted to the current schema with defaults."""
    older = open_tables(spark, root).leads.drop(*OLDER_SNAPSHOT_MISSING)
    return conform_leads(older).select("id", *OLDER_SNAPSHOT_MISSING)


BACKFILL_FIELDS = ("services", "target_customer", "target_industries", "service_categories", "keywords",
                   "negative_keywords", "preferred_lead_types", "outreach_preferences", "qualification_rules")


def backfill_from_defaults(profiles: DataFrame, defaults: DataFrame) -> DataFrame:
    """Fill empty descriptive fields from ``defaults`` (keyed by ``name``); never overwrite a value."""
    d = defaults.select(F.col("name").alias("_dname"), *[F.col(f).alias(f"_d_{f}") for f in BACKFILL_FIELDS])
    joined = profiles.join(d, F.col("name") == F.col("_dname"), "left")
    filled = [F.coalesce(F.when(F.col(f) != "", F.col(f)), F.col(f"_d_{f}"), F.col(f), F.lit("")).alias(f)
              for f in BACKFILL_FIELDS]
    count = sum(((F.coalesce(F.col(f), F.lit("")) == "") & (F.coalesce(F.col(f"_d_{f}"), F.lit("")) != ""))
                .cast("int") for f in BACKFILL_FIELDS)
    keep = [c for c in CLIENT_COLUMNS if c not in BACKFILL_FIELDS]
    return joined.select(*keep, *filled, count.alias("filled_fields"))


def backfill_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles with empty descriptive fields filled from other profiles of the same client name.

    The defaults table holds, per trimmed client name, the value of the lowest-id
    profile with that field non-empty.
    """
    profiles = _normalize_clients(open_tables(spark, root).client_profiles)
    defaults = profiles.groupBy("name").agg(*[
        F.min_by(F.when(F.col(f) != "", F.col(f)), F.when(F.col(f) != "", F.col("id"))).alias(f)
        for f in BACKFILL_FIELDS])
    return backfill_from_defaults(profiles, defaults)
