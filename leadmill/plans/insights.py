"""Operational summaries over stored leads, reviews and the command log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadmill.operators import lifecycle as L
from leadmill.operators.prepare import client_names
from leadmill.plans.profile_jobs import _reviews
from leadmill.sources.tables import open_tables, read_commands

DEFAULT_AS_OF = "2026-07-01"
CLOSED_STATUSES = ("Converted", "Not Fit")
# Age buckets by whole days since the last update: upper bounds, inclusive.
AGE_BUCKETS = ((7, "0-7 days"), (30, "8-30 days"), (90, "31-90 days"))
OLDEST_BUCKET = "over 90 days"


def lead_aging(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open leads (not Converted or Not Fit) per owner, status and days since their last update."""
    leads = open_tables(spark, root).leads.where(~F.col("status").isin(*CLOSED_STATUSES))
    age = F.datediff(F.lit(as_of).cast("date"), F.to_date("updated_at"))
    bucket = F.when(age < 0, "updated after as-of")
    for bound, label in AGE_BUCKETS:
        bucket = bucket.when(age <= bound, label)
    bucket = bucket.otherwise(OLDEST_BUCKET)
    return (leads.withColumn("age_bucket", bucket).groupBy("owner", "status", "age_bucket")
            .agg(F.count("*").alias("leads"), F.min("updated_at").alias("oldest_update")))


LEAD_AGING_SQL = """
SELECT owner, status,
       CASE WHEN d < 0 THEN 'updated after as-of' WHEN d <= 7 THEN '0-7 days' WHEN d <= 30 THEN '8-30 days'
            WHEN d <= 90 THEN '31-90 days' ELSE 'over 90 days' END AS age_bucket,
       count(*) AS leads, min(updated_at) AS oldest_update
FROM (SELECT *, date_diff('day', CAST(updated_at AS DATE), DATE '2026-07-01') AS d FROM leads
      WHERE status NOT IN ('Converted', 'Not Fit'))
GROUP BY 1, 2, 3
"""


def client_review_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per client with drafted reviews: count, mean rating, negative and attention counts."""
    cat = open_tables(spark, root)
    r = _reviews(cat).where(F.col("outcome") == "drafted")
    return r.groupBy("client_id").agg(
        F.count("*").alias("reviews"), F.avg("rating").alias("avg_rating"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"),
        F.count_if(F.col("sentiment") == "positive").alias("positive"),
        F.count_if(F.col("attention_required")).alias("needs_attention"))


CLIENT_REVIEW_SUMMARY_SQL = """
SELECT client_id, count(*) AS reviews, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE s = 'negative') AS negative, count(*) FILTER (WHERE s = 'positive') AS positive,
       count(*) FILTER (WHERE s = 'negative') AS needs_attention
FROM (SELECT r.client_id, r.rating,
             CASE WHEN r.rating <= 2 OR lower(r.text) LIKE '%slow%' OR lower(r.text) LIKE '%bad%'
                       OR lower(r.text) LIKE '%poor%' OR lower(r.text) LIKE '%confusing%' THEN 'negative'
                  WHEN r.rating = 3 THEN 'neutral' ELSE 'positive' END AS s
      FROM review_submissions r JOIN client_profiles c ON c.id = r.client_id WHERE r.rating IS NOT NULL)
GROUP BY client_id
"""


def command_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per command op as written: distinct commands, accepted ones and rejections by reason."""
    cat = open_tables(spark, root)
    checked = L.validate_commands(cat.lead_commands, cat.leads)
    return checked.groupBy("op").agg(
        F.count("*").alias("commands"), F.count_if(F.col("reason").isNull()).alias("accepted"),
        *[F.count_if(F.col("reason") == r).alias(a) for r, a in (
            ("Unsupported command", "unsupported_command"), ("Lead not found", "lead_not_found"),
            ("Unsupported lead status", "unsupported_status"), ("Due date is required", "missing_due_date"))])


COMMAND_OUTCOME_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT * FROM lead_commands),
r AS (SELECT c.op, CASE WHEN c.op NOT IN ('status', 'assign', 'approve', 'attach', 'close', 'schedule') THEN 'u'
            WHEN c.op IN ('status', 'assign', 'approve', 'attach') AND l.id IS NULL THEN 'n'
            WHEN c.op = 'status' AND (c.status IS NULL OR c.status NOT IN ('New', 'Qualified', 'Contacted', 'Follow-up',
                 'Converted', 'Not Fit')) THEN 's'
            WHEN c.op = 'schedule' AND (c.due_date IS NULL OR c.due_date = '') THEN 'd' END AS reason
      FROM c LEFT JOIN leads l ON l.id = c.target_id)
SELECT op, count(*) AS commands, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason = 'u') AS unsupported_command, count(*) FILTER (WHERE reason = 'n') AS lead_not_found,
       count(*) FILTER (WHERE reason = 's') AS unsupported_status, count(*) FILTER (WHERE reason = 'd') AS missing_due_date
FROM r GROUP BY op
"""


def client_statement(spark: SparkSession, root: str) -> DataFrame:
    """Per client and month: leads delivered, their value and conversions, and the reviews received.

    A lead is delivered by its first approval; one that was stored as approved counts for no month.
    """
    cat = open_tables(spark, root)
    approval = F.when(F.col("op") == "approve", F.col("seq"))
    written = F.when(F.col("op") == "approve", F.lit("Contacted")).otherwise(F.col("status"))
    # Folded per lead before the shuffle, so a busy lead costs no more than others.
    fate = L.well_formed(read_commands(spark, root, "status", "approve")).groupBy(F.col("target_id").alias("id")).agg(
        F.min_by("issued_at", approval).alias("at"), F.max_by(written, "seq").alias("final")).where("at is not null")
    leads = cat.leads.where(F.col("outreach_status") != L.APPROVED_OUTREACH).select("id", F.col("matched_client_id").alias("client_id"), "budget")
    delivered = leads.where("client_id is not null").join(fate, "id").select(
        "client_id", F.trunc("at", "month").alias("month"), F.lit(1).alias("delivered"), F.col("budget").alias("delivered_value"),
        (F.col("final") == "Converted").cast("int").alias("converted"))
    reviews = _reviews(cat).where("outcome = 'drafted'").select(
        "client_id", F.trunc("submitted_at", "month").alias("month"), F.lit(1).alias("reviews"), F.col("attention_required").cast("int").alias("attention_reviews"))
    counts = ("delivered", "delivered_value", "converted", "reviews", "attention_reviews")
    months = delivered.unionByName(reviews, allowMissingColumns=True).groupBy("client_id", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    return months.join(client_names(cat.client_profiles).select("client_id", "client_name"), "client_id").select("client_id", "month", "client_name", *counts)


def keyword_yield(spark: SparkSession, root: str) -> DataFrame:
    """Per category and word of lead texts, converted and unfit leads, and how far conversion is above the category's."""
    ended = open_tables(spark, root).leads.where("status in ('Converted', 'Not Fit')").select(
        F.lower("category").alias("category"), "context", (F.col("status") == "Converted").cast("int").alias("won"))
    words = F.array_distinct(F.transform(F.regexp_extract_all("context", F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower))
    by_word = ended.select("category", "won", F.explode(words).alias("word")).groupBy("category", "word").agg(
        F.sum("won").alias("converted"), F.sum(1 - F.col("won")).alias("not_fit"))
    share = ended.groupBy("category").agg(F.avg("won").alias("_share"))
    return by_word.join(share, "category").select(
        "category", "word", "converted", "not_fit", (F.col("converted") / (F.col("converted") + F.col("not_fit")) - F.col("_share")).alias("lift"))


KEYWORD_YIELD_SQL = r"""
WITH ended AS (SELECT id, lower(category) AS category, context, CAST(status = 'Converted' AS INT) AS won
               FROM leads WHERE status IN ('Converted', 'Not Fit')),
words AS (SELECT DISTINCT id, category, won, lower(unnest(regexp_extract_all(context, '[\p{L}\p{Nd}]+'))) AS word FROM ended),
share AS (SELECT category, avg(won) AS share FROM ended GROUP BY category)
SELECT category, word, sum(won)::BIGINT AS converted, sum(1 - won)::BIGINT AS not_fit, avg(won) - any_value(share) AS lift
FROM words JOIN share USING (category) GROUP BY category, word
"""
