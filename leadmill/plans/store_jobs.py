"""Jobs that fill a new lead store from the stored tables and report on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadmill.operators.ordering import with_position
from leadmill.operators.prepare import client_names
from leadmill.plans.lead_store import LeadStore, owner_pipeline, route_high_priority, take_all
from leadmill.session import scratch_path
from leadmill.sources.tables import Catalog, open_tables

EXPORTED = ("category", "city", "priority", "status", "owner", "client_name", "outreach_status", "workflow_state", "next_action",
            "estimated_value", "match_score")


def unified_lead_intake(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every pushed payload, file record and feed item, taken into one store."""
    return take_all(LeadStore(spark, root, scratch_path(spark, "lead-store")))


def operations_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Each owner's pipeline after the command log, the intake of all sources and the routing of urgent leads."""
    store = LeadStore(spark, root, scratch_path(spark, "lead-store"))
    store.apply_commands()
    route_high_priority(store, take_all(store))
    return owner_pipeline(store.leads(), store.tasks())


def day_end_export(spark: SparkSession, root: str) -> DataFrame:
    """Every lead, old and new, in export order after the command log and the intake of all sources; exports are written too."""
    store = LeadStore(spark, root, scratch_path(spark, "lead-store"))
    store.apply_commands()
    created = take_all(store).where("outcome = 'created'").select(F.col("lead_id").alias("id"), "origin", "source_id", "item_no")
    store.export(scratch_path(spark, "day-end"))
    names = client_names(store.tables().client_profiles).select(F.col("client_id").alias("matched_client_id"), "client_name")
    rows = store.leads().join(names, "matched_client_id", "left").join(created, "id", "left").withColumns({
        "origin": F.coalesce("origin", F.lit("stored")), "source_id": F.coalesce("source_id", "id"), "item_no": F.coalesce("item_no", F.lit(0)),
        "client_name": F.coalesce("client_name", F.lit(""))})
    return with_position(rows.select("id", "origin", "source_id", "item_no", *EXPORTED), [F.col("priority"), F.col("id")]).select(
        "origin", "source_id", "item_no", "position", *EXPORTED)


def client_onboarding(spark: SparkSession, root: str, new_since: str = "2025-12-01") -> DataFrame:
    """Free leads that clients created since ``new_since`` fit better than any known client, and so now go to them."""
    profiles = open_tables(spark, root).client_profiles
    is_new = F.col("created_at") >= F.lit(new_since).cast("timestamp_ntz")
    store = LeadStore(spark, Catalog(spark, root, client_profiles=profiles.where(~is_new)), scratch_path(spark, "lead-store"))
    return store.offer_to_new_clients(profiles.where(is_new))
