"""Bulk intake from uploaded CSV files and fetched RSS/Atom documents, and channel comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadmill.functions import rules as R
from leadmill.functions.text import strip_ws
from leadmill.operators import intake
from leadmill.operators.ordering import top_k
from leadmill.operators.prepare import active_profiles
from leadmill.operators.scoring import score_leads as _score
from leadmill.sources.csv_uploads import header_check, parse_uploads
from leadmill.sources.feeds import item_fields, parse_feeds
from leadmill.sources.payloads import PASSTHROUGH_KEYS, text_budget, validation_error
from leadmill.session import cut_lineage
from leadmill.sources.tables import open_tables

MALFORMED_FEED = "Malformed feed"


def _first_filled(*cols: str) -> F.Column:
    """First cell that is neither absent nor '' (a CSV cell's fallback rule)."""
    return F.coalesce(*[F.when(F.col(c) != "", F.col(c)) for c in cols])


def csv_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Header names, missing required columns and the header error of every upload."""
    parsed = parse_uploads(open_tables(spark, root).csv_uploads)
    return header_check(parsed).select("upload_id", "header", "missing", "passes", "error")


class CsvImport:
    """Import of every uploaded CSV file of one folder, in (uploaded_at, upload_id) order.

    ``uploads`` and ``leads`` take the place of the folder's own tables.
    """

    def __init__(self, spark: SparkSession, root: str, uploads: DataFrame | None = None, leads: DataFrame | None = None):
        cat = open_tables(spark, root)
        uploads = cat.csv_uploads if uploads is None else uploads
        history = (cat.leads if leads is None else leads).select("id", "category", "city", "context", "budget")
        parsed = cut_lineage(parse_uploads(uploads), "parsed-uploads")
        self.checks = header_check(parsed)
        meta = uploads.select("upload_id", "file_name", "actor", "uploaded_at")
        passing = self.checks.where("passes").select("upload_id")
        records = parsed.where(F.col("line_no") >= 2).join(passing, "upload_id", "left_semi").join(meta, "upload_id")
        context = strip_ws(F.coalesce(_first_filled("context", "lead_context"), F.lit("")))
        rec = records.select(
            "upload_id", "line_no", "actor", F.col("uploaded_at").alias("received_at"),
            F.lit("csv").alias("channel"),
            strip_ws(F.coalesce(_first_filled("source"), F.lit(R.DEFAULT_SOURCE))).alias("source"),
            strip_ws(F.coalesce(_first_filled("category"), F.lit(""))).alias("category"),
            strip_ws(F.coalesce(_first_filled("city"), F.lit(""))).alias("city"),
            context.alias("context"),
            text_budget("budget").alias("budget"),
            strip_ws(F.coalesce(_first_filled("source_url", "source_reference"), F.lit(""))).alias("source_url"),
            F.coalesce(strip_ws(_first_filled("raw_source_text")), context).alias("raw_source_text"),
            strip_ws(F.coalesce(_first_filled("contact_info", "contact"), F.lit(""))).alias("contact_info"),
            *[_first_filled(k).alias(f"in_{k}") for k in PASSTHROUGH_KEYS])
        rec = rec.withColumn("error", F.when(validation_error(F.lit(True)).isNotNull(), F.concat(
            F.lit("Line "), F.col("line_no"), F.lit(": "), validation_error(F.lit(True)))))
        self.id_base = intake.max_stored_id(history)
        order = F.struct("received_at", "upload_id", "line_no")
        self.outcomes = cut_lineage(intake.resolve_reject_outcomes(rec, history, order, self.id_base, "upload_id",
                                                                   ["received_at"], "line_no"))
        created = self.outcomes.where(F.col("outcome") == "created")
        self.lead_rows = intake.build_lead_rows(_score(created, active_profiles(cat.client_profiles), "lead_id"))
        self.meta = meta

    def result(self) -> DataFrame:
        cols = ("upload_id", "line_no", "outcome", "error", "lead_id", "category", "city", "budget", "priority",
                "matched_client_id", "match_score")
        created = self.lead_rows.select(*cols)
        others = self.outcomes.where(F.col("outcome") != "created").select(
            "upload_id", "line_no", "outcome", "error", "lead_id",
            *[F.when(F.col("outcome") != "error", F.col(c)).alias(c) for c in ("category", "city", "budget")],
            F.lit(None).cast("string").alias("priority"), F.lit(None).cast("bigint").alias("matched_client_id"),
            F.lit(None).cast("int").alias("match_score"))
        return created.unionByName(others).withColumn("line_no", F.col("line_no").cast("int"))

    def batches(self) -> DataFrame:
        """One import batch record per upload, header failures and empty files included."""
        counts = self.outcomes.groupBy("upload_id").agg(
            F.count("*").alias("_total"), F.count_if(F.col("outcome") == "created").alias("_created"),
            F.count_if(F.col("outcome") == "duplicate").alias("_dups"),
            F.count_if(F.col("outcome") == "error").alias("_errors"))
        b = (self.meta.join(self.checks.select("upload_id", "passes"), "upload_id", "left")
             .join(counts, "upload_id", "left"))
        failed = ~F.coalesce(F.col("passes"), F.lit(False))
        n = lambda c: F.when(failed, F.lit(0)).otherwise(F.coalesce(F.col(c), F.lit(0))).cast("bigint")
        b = b.select("upload_id", "actor", F.lit(R.CSV_SOURCE).alias("source"), "file_name",
                     n("_total").alias("total_rows"), n("_created").alias("created_count"),
                     n("_dups").alias("duplicate_count"),
                     F.when(failed, F.lit(1)).otherwise(F.coalesce("_errors", F.lit(0))).cast("bigint")
                     .alias("error_count"), F.col("uploaded_at").alias("created_at"))
        return (b.withColumn("status", F.when(F.col("error_count") > 0, "Completed with errors").otherwise("Completed"))
                .withColumn("summary", F.concat(F.col("created_count"), F.lit(" created, "), F.col("duplicate_count"),
                                                F.lit(" duplicates, "), F.col("error_count"), F.lit(" errors"))))


def csv_lead_import(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every record of every uploaded CSV file."""
    return CsvImport(spark, root).result()


def import_summary(spark: SparkSession, root: str) -> DataFrame:
    """One import batch record per upload."""
    return CsvImport(spark, root).batches().select(
        "upload_id", "actor", "source", "file_name", "total_rows", "created_count", "duplicate_count",
        "error_count", "status", "summary", "created_at")


def import_history(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The most recent n import batches."""
    b = CsvImport(spark, root).batches()
    top = top_k(b, [F.col("created_at").desc(), F.col("upload_id").desc()], n)
    return top.select("position", "upload_id", "file_name", "total_rows", "created_count", "duplicate_count",
                      "error_count", "status", "summary", "created_at")


def feed_items(spark: SparkSession, root: str) -> DataFrame:
    """The first ten items of every parseable feed document, with inferred lead fields."""
    items = parse_feeds(open_tables(spark, root).feed_documents).where("parsed AND item_no > 0")
    return item_fields(items).select("fetch_id", "item_no", "title", "description", "context", "category",
                                     "city", "budget", "source_url")


class FeedDiscovery:
    """Leads discovered in every fetched document, in (fetched_at, fetch_id, item_no) order.

    ``documents`` and ``leads`` take the place of the folder's own tables.
    """

    def __init__(self, spark: SparkSession, root: str, documents: DataFrame | None = None, leads: DataFrame | None = None):
        cat = open_tables(spark, root)
        leads = cat.leads if leads is None else leads
        parsed = cut_lineage(parse_feeds(cat.feed_documents if documents is None else documents), "parsed-feeds")
        self.parsed = parsed
        items = item_fields(parsed.where("parsed AND item_no > 0"))
        context = strip_ws("context")
        rec = items.select(
            "fetch_id", "item_no", "feed_url", F.col("fetched_at").alias("received_at"),
            F.lit("feed").alias("channel"), F.lit("RSS discovery").alias("actor"),
            F.lit(R.FEED_SOURCE).alias("source"), strip_ws("category").alias("category"),
            strip_ws("city").alias("city"), context.alias("context"), "budget",
            strip_ws("source_url").alias("source_url"),
            F.coalesce(F.when(F.col("description") != "", strip_ws("description")), context).alias("raw_source_text"),
            F.lit("").alias("contact_info"), *[F.lit(None).cast("string").alias(f"in_{k}") for k in PASSTHROUGH_KEYS])
        rec = rec.withColumn("error", validation_error(F.lit(True)))
        self.id_base = intake.max_stored_id(leads)
        order = F.struct("received_at", "fetch_id", "item_no")
        self.outcomes = cut_lineage(intake.resolve_reject_outcomes(rec, leads, order, self.id_base, "fetch_id",
                                                                   ["received_at"], "item_no"))
        created = self.outcomes.where(F.col("outcome") == "created")
        self.lead_rows = intake.build_lead_rows(_score(created, active_profiles(cat.client_profiles), "lead_id"))

    def result(self) -> DataFrame:
        created = self.lead_rows.select("fetch_id", "item_no", "outcome", "error", "lead_id", "category", "city",
                                        "budget", "priority", "matched_client_id")
        others = self.outcomes.where(F.col("outcome") != "created").select(
            "fetch_id", "item_no", "outcome", "error", "lead_id",
            *[F.when(F.col("outcome") != "error", F.col(c)).alias(c) for c in ("category", "city", "budget")],
            F.lit(None).cast("string").alias("priority"), F.lit(None).cast("bigint").alias("matched_client_id"))
        rows = created.unionByName(others).withColumn("item_no", F.col("item_no").cast("int"))
        return rows.unionByName(self.malformed())

    def malformed(self) -> DataFrame:
        """One error row, item 0, for each document that isn't XML."""
        return self.parsed.where(~F.col("parsed")).select(
            "fetch_id", F.lit(0).alias("item_no"), F.lit("error").alias("outcome"), F.lit(MALFORMED_FEED).alias("error"),
            F.lit(None).cast("bigint").alias("lead_id"), F.lit(None).cast("string").alias("category"),
            F.lit(None).cast("string").alias("city"), F.lit(None).cast("bigint").alias("budget"),
            F.lit(None).cast("string").alias("priority"), F.lit(None).cast("bigint").alias("matched_client_id"))

    def summary(self) -> DataFrame:
        docs = self.parsed.where("parsed").select("fetch_id", "feed_url").distinct()
        per = self.outcomes.groupBy("fetch_id").agg(
            F.count("*").alias("processed"), F.count_if(F.col("outcome") == "created").alias("created"),
            F.sort_array(F.collect_list(F.when(F.col("outcome") != "created", F.struct("item_no", "error"))))
            .alias("_errs"))
        return (docs.join(per, "fetch_id", "left")
                .select("fetch_id", "feed_url", F.coalesce("processed", F.lit(0)).cast("bigint").alias("processed"),
                        F.coalesce("created", F.lit(0)).cast("bigint").alias("created"),
                        F.coalesce(F.transform("_errs", lambda e: e["error"]), F.array().cast("array<string>"))
                        .alias("errors")))

    def run_rows(self) -> DataFrame:
        """One Opportunity Discovery run per parsed document with its created count."""
        s = self.summary()
        return s.select("fetch_id", F.lit(R.WORKFLOWS[0]).alias("workflow"), F.lit("Active").alias("status"),
                        F.col("created").alias("records_processed"),
                        F.concat(F.lit("RSS feed processed: "), F.col("feed_url")).alias("detail"))


def feed_lead_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every feed item (and one error row per unparseable document)."""
    return FeedDiscovery(spark, root).result()


def feed_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per parseable document: items processed, leads created and the ordered errors."""
    return FeedDiscovery(spark, root).summary()


def intake_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Received, created, duplicate and error counts and created value per intake channel."""
    from leadmill.plans.intake_jobs import JsonIntake

    json_rows = JsonIntake(spark, root).outcomes.select("channel", "outcome", "budget")
    csv_rows = CsvImport(spark, root).outcomes.select(F.lit("csv").alias("channel"), "outcome", "budget")
    feed_rows = FeedDiscovery(spark, root).result().select(F.lit("feed").alias("channel"), "outcome", "budget")
    rows = json_rows.unionByName(csv_rows).unionByName(feed_rows)
    agg = rows.groupBy("channel").agg(
        F.count("*").alias("received"), F.count_if(F.col("outcome") == "created").alias("created"),
        F.count_if(F.col("outcome") == "duplicate").alias("duplicates"),
        F.count_if(F.col("outcome") == "error").alias("errors"),
        F.coalesce(F.sum(F.when(F.col("outcome") == "created", F.col("budget"))), F.lit(0)).cast("bigint")
        .alias("created_value"))
    return agg.withColumn("duplicate_share", F.col("duplicates").cast("double") / F.col("received"))
