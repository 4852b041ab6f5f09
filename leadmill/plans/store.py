"""Runs that load client profiles, accounts and reviews into a folder, and that write exports.

A store holds one folder per output table with one ``batch=<run>`` partition per run. A
later run skips what earlier runs stored, so repeating a load adds nothing. Leads have a
store of their own, see ``lead_store``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadmill.streaming.common import committed_batches, read_batches, write_batch


def next_run_id(spark: SparkSession, store: str, table: str) -> int:
    """One more than the highest committed run recorded for ``table`` (0 for a new store)."""
    runs = committed_batches(spark, store, table)
    return max(runs) + 1 if runs else 0


def _audit(df: DataFrame, at) -> DataFrame:
    return df.withColumn("created_at", F.lit(at).cast("timestamp_ntz"))


def run_client_profile_load(spark: SparkSession, root: str, store: str, at: str,
                            run_id: int | None = None) -> DataFrame:
    """Load profiles whose id is not stored yet; one client.created audit row each. Returns the new rows."""
    from leadmill.plans.profile_jobs import client_audit_rows, client_profile_load

    run_id = next_run_id(spark, store, "clients") if run_id is None else run_id
    loaded = client_profile_load(spark, root)
    known = read_batches(spark, store, "clients", loaded.schema, before=run_id).select("id")
    new = loaded.join(known, "id", "left_anti")
    write_batch(new, store, "clients", run_id)
    written = read_batches(spark, store, "clients", loaded.schema, only=run_id)
    write_batch(_audit(client_audit_rows(written), at), store, "client_audit", run_id)
    return written


def run_user_account_load(spark: SparkSession, root: str, store: str, at: str,
                          run_id: int | None = None) -> DataFrame:
    """Load users whose normalized email is not stored yet; one user.created audit row each."""
    from leadmill.plans.profile_jobs import user_account_load, user_audit_rows

    run_id = next_run_id(spark, store, "users") if run_id is None else run_id
    users = user_account_load(spark, root).where(F.col("outcome") == "loaded")
    known = read_batches(spark, store, "users", users.schema, before=run_id).select("email")
    new = users.join(known, "email", "left_anti")
    write_batch(new, store, "users", run_id)
    written = read_batches(spark, store, "users", users.schema, only=run_id)
    write_batch(_audit(user_audit_rows(written), at), store, "user_audit", run_id)
    return written


def run_review_response_load(spark: SparkSession, root: str, store: str, at: str,
                             run_id: int | None = None) -> DataFrame:
    """Store drafted reviews not stored yet; one review.response_drafted audit row each."""
    from leadmill.plans.profile_jobs import review_response_load

    run_id = next_run_id(spark, store, "reviews") if run_id is None else run_id
    drafted = review_response_load(spark, root).where(F.col("outcome") == "drafted")
    known = read_batches(spark, store, "reviews", drafted.schema, before=run_id).select("review_id")
    new = drafted.join(known, "review_id", "left_anti")
    write_batch(new, store, "reviews", run_id)
    written = read_batches(spark, store, "reviews", drafted.schema, only=run_id)
    audit = written.select(F.lit("system").alias("actor"), F.lit("review.response_drafted").alias("action"),
                           F.lit("client").alias("entity_type"), F.col("client_id").alias("entity_id"),
                           F.lit("Review response draft generated").alias("detail"))
    write_batch(_audit(audit, at), store, "review_audit", run_id)
    return written


def run_exports(spark: SparkSession, root: str, out: str, actor: str, at: str) -> None:
    """Write the leads and tasks CSV files and their export.generated audit rows."""
    from leadmill.plans.exports import check_export, export_audit_row, lead_csv_export, task_csv_export, write_export

    for kind in ("leads", "tasks"):
        check_export(spark, root, actor, kind)
    write_export(lead_csv_export(spark, root), os.path.join(out, "leads_csv"))
    write_export(task_csv_export(spark, root), os.path.join(out, "tasks_csv"))
    audit = export_audit_row(spark, "leads", actor, at).unionByName(export_audit_row(spark, "tasks", actor, at))
    audit.write.parquet(os.path.join(out, "export_audit"))
