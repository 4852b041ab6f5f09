"""One store of leads for all sources and for the command log.

A run writes its tables under fresh paths and then a small record of these paths; only what
such a record names belongs to the store. So a run that stops half-way leaves the store as
it was and is simply started again. Every run sees the leads of all runs before it, takes
only input that none of them has processed, and numbers its leads above theirs. Runs of one
store go one after the other.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadmill.functions import rules as R
from leadmill.operators import intake, lifecycle as L
from leadmill.operators.matching import best_client
from leadmill.operators.prepare import active_profiles, normalize_clients
from leadmill.operators.scoring import score_leads
from leadmill.plans.dashboard import daily_report, write_daily_report
from leadmill.plans.exports import export_audit_row, lead_csv_export, task_csv_export, write_export
from leadmill.plans.import_jobs import CsvImport, FeedDiscovery
from leadmill.plans.intake_jobs import JsonIntake
from leadmill.plans.profile_jobs import client_audit_rows
from leadmill.session import cut_lineage
from leadmill.sources.tables import Catalog, open_tables
from leadmill.streaming.common import child_folders, path_exists

# Columns of a lead that commands change, read from ``new_*`` after they are applied.
CHANGED = ("status", "notes", "owner", "outreach_status", "workflow_state", "next_action",
           "attachment_name", "attachment_path", "attachment_type", "updated_at")
# Columns of a lead that a new client match changes.
MATCH_COLUMNS = ("client_fit", "matched_client_id", "match_score", "match_reasons", "priority", "explanation", "workflow_state")
# Stored tables that runs add rows to, numbered above the rows they have.
ADDED_TO = ("lead_events", "audit_logs", "automation_runs", "client_profiles")
OUTCOME_COLUMNS = ("origin", "source_id", "item_no", "outcome", "error", "lead_id", "existing_lead_id", "category", "city",
                   "budget", "priority", "matched_client_id")


class StoreTables(Catalog):
    """The tables of a lead store as they are now, for every job that reads stored tables.

    Leads and tasks include what runs created and changed, the timeline, audit and workflow
    logs what they wrote, and the profiles those taken in later. Other tables are the stored ones.
    """

    def __init__(self, store: LeadStore):
        super().__init__(store.spark, store.cat.root)
        self.store = store

    def __getattr__(self, name: str) -> DataFrame:
        stored = getattr(self.store.cat, name)
        if name in ("leads", "follow_up_tasks"):
            return self.store.leads() if name == "leads" else self.store.tasks()
        added = self.store.read(name) if name in ADDED_TO else None
        return stored if added is None else stored.unionByName(added.select(*stored.columns))


class LeadStore:
    """Leads, tasks and logs that grow out of the stored tables in ``root``, a folder or catalog, kept under ``folder``."""

    def __init__(self, spark: SparkSession, root: str | Catalog, folder: str):
        self.spark, self.folder = spark, folder
        self.cat = open_tables(spark, root)
        self.known: dict[str, dict[str, str]] = {}

    def tables(self) -> StoreTables:
        """All tables as they are now; jobs take them in place of a folder."""
        return StoreTables(self)

    def _numbered(self, table: str, rows: DataFrame) -> DataFrame:
        """New rows of a stored log with its columns and ids above those it has; ids may leave gaps."""
        base = getattr(self.tables(), table).agg(F.max("id")).first()[0] or 0
        rows = rows.withColumn("id", F.monotonically_increasing_id() + base + 1)
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in getattr(self.cat, table).schema.fields])

    def runs(self) -> list[dict[str, str]]:
        """Table names and paths of every finished run, the oldest first."""
        records = os.path.join(self.folder, "runs")
        for name in sorted(set(child_folders(self.spark, records)) - self.known.keys()):
            if path_exists(self.spark, os.path.join(records, name, "_SUCCESS")):  # a finished record never changes
                self.known[name] = dict(map(tuple, self.spark.read.parquet(os.path.join(records, name)).collect()))
        return [self.known[name] for name in sorted(self.known)]

    def finish(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write the tables of one run and add it to the store; returns them as written."""
        number, attempt = len(self.runs()), uuid.uuid4().hex
        paths = {name: os.path.join(self.folder, name, attempt) for name in tables}
        for name, df in tables.items():
            df.write.parquet(paths[name])
        record = self.spark.createDataFrame(list(paths.items()), "name string, path string").coalesce(1)
        record.write.parquet(os.path.join(self.folder, "runs", f"{number:09d}"))
        return {name: self.spark.read.parquet(path) for name, path in paths.items()}

    def read(self, table: str) -> DataFrame | None:
        """All rows that finished runs have written to a table."""
        paths = [run[table] for run in self.runs() if table in run]
        return self.spark.read.parquet(*paths) if paths else None

    def _current(self, table: str, stored: DataFrame) -> DataFrame:
        """The latest snapshot, or the stored table, and what runs have added since."""
        runs = self.runs()
        last = max((i for i, run in enumerate(runs) if f"{table}_snapshot" in run), default=-1)
        base = self.spark.read.parquet(runs[last][f"{table}_snapshot"]) if last >= 0 else stored
        added = [run[table] for run in runs[last + 1:] if table in run]
        return base.unionByName(self.spark.read.parquet(*added).select(*base.columns)) if added else base

    def leads(self) -> DataFrame:
        """Every lead as it is now, with all its columns."""
        return self._current("leads", self.cat.leads)

    def tasks(self) -> DataFrame:
        """Every follow-up task as it is now."""
        return self._current("tasks", self.cat.follow_up_tasks)

    def _unseen(self, df: DataFrame, origin: str, key: str) -> DataFrame:
        seen = self.read("processed")
        return df if seen is None else df.join(seen.where(F.col("origin") == origin).select(F.col("source_id").alias(key)), key, "left_anti")

    def _take_in(self, job, origin: str, key: str, item: str | None, more: dict[str, DataFrame]) -> DataFrame:
        """Store everything that an intake job creates, with the outcome of each of its rows."""
        keys = [key] + ([item] if item else [])
        rows = cut_lineage(job.lead_rows, "lead-rows")
        # Lead ids rise above the stored leads; task ids must rise above the stored tasks too.
        shift = max(0, intake.max_stored_id(self.tasks()) - job.id_base)
        tasks = intake.task_rows(rows).withColumn("task_id", F.col("task_id") + shift)
        place = [F.lit(origin).alias("origin"), F.col(key).cast("long").alias("source_id"),
                 (F.col(item) if item else F.lit(0)).cast("int").alias("item_no")]
        scored = rows.select(F.col("lead_id").alias("_lead"), "priority", "matched_client_id")
        known = job.outcomes.join(scored, F.col("lead_id") == F.col("_lead"), "left")
        is_error = F.col("outcome") == "error"
        outcomes = known.select(
            *place, "outcome", F.when(is_error, F.col("error")).alias("error"), "lead_id",
            F.when(F.col("outcome") == "duplicate", F.col("duplicate_of")).alias("existing_lead_id"),
            *[F.when(~is_error, F.col(c)).alias(c) for c in ("category", "city", "budget")], "priority", "matched_client_id")
        marked = lambda df: df.select(*place, *[c for c in df.columns if c not in keys])
        duplicates = job.outcomes.where(F.col("outcome") == "duplicate")
        written = self.finish({
            "leads": rows.select(*intake.LEAD_COLUMNS),
            "tasks": tasks.select(F.col("task_id").alias("id"), "lead_id", "client_id", "due_date", "task", F.col("task_owner").alias("owner"),
                                  F.col("task_status").alias("status"), F.col("task_created_at").alias("created_at")),
            "lead_events": self._numbered("lead_events", marked(intake.intake_event_rows(tasks, keys))),
            "audit_logs": self._numbered("audit_logs", marked(intake.audit_rows(rows, keys))),
            "automation_runs": self._numbered("automation_runs", marked(intake.run_log_rows(tasks, duplicates, keys))),
            "outcomes": outcomes, **more})
        return written["outcomes"]

    def take_payloads(self) -> DataFrame:
        """Take in pushed payloads that no run has processed; the outcome of each."""
        new = cut_lineage(self._unseen(self.cat.intake_payloads, "json", "seq"), "new-payloads")
        return self._take_in(JsonIntake(self.spark, self.tables(), new, self.leads()), "json", "seq", None, {"processed": _processed(new, "json", "seq")})

    def take_uploads(self) -> DataFrame:
        """Take in uploaded files that no run has processed, with an import batch row for each."""
        new = self._unseen(self.cat.csv_uploads, "csv", "upload_id")
        job = CsvImport(self.spark, self.tables(), new, self.leads())
        return self._take_in(job, "csv", "upload_id", "line_no", {"processed": _processed(new, "csv", "upload_id"), "import_batches": job.batches()})

    def take_feeds(self) -> DataFrame:
        """Take in fetched documents that no run has processed, with a discovery run row for each that parses."""
        new = self._unseen(self.cat.feed_documents, "feed", "fetch_id")
        job = FeedDiscovery(self.spark, self.tables(), new, self.leads())
        outcomes = self._take_in(job, "feed", "fetch_id", "item_no", {"processed": _processed(new, "feed", "fetch_id"), "discovery_runs": job.run_rows(),
                                                                      "malformed_feeds": job.malformed()})
        return outcomes.unionByName(self.spark.read.parquet(self.runs()[-1]["malformed_feeds"]).select(
            F.lit("feed").alias("origin"), F.col("fetch_id").alias("source_id"), "item_no", "outcome", "error"), allowMissingColumns=True)

    def apply_commands(self, commands: DataFrame | None = None, origin: str = "command") -> DataFrame:
        """Apply commands (the command log by default) whose seq no run has processed; all leads afterwards.

        Commands that don't come from the log have an ``origin`` of their own, so that their seqs are not taken for those of the log.
        """
        new = self._unseen(self.cat.lead_commands if commands is None else commands, origin, "seq")
        leads, tasks = self.leads(), self.tasks()
        checked = cut_lineage(L.validate_commands(new, leads), "checked-commands")
        accepted = checked.where("reason is null").drop("reason")
        changed = L.apply_to_leads(leads, accepted)
        return self.finish({
            "leads_snapshot": changed.select(*[F.col(f"new_{c}").alias(c) if c in CHANGED else F.col(c) for c in leads.columns]),
            "tasks_snapshot": L.apply_to_tasks(tasks, leads, accepted),
            "lead_events": self._numbered("lead_events", L.lifecycle_event_rows(accepted, tasks)),
            "audit_logs": self._numbered("audit_logs", L.lifecycle_audit_rows(accepted)),
            "command_rejects": checked.where("reason is not null").select("seq", "op", "target_id", "reason"),
            "attachments": L.attachment_rows(accepted), "approval_notices": L.approval_notices(accepted, leads, self.tables().client_profiles),
            "processed": _processed(checked, origin, "seq")})["leads_snapshot"]

    def take_clients(self, profiles: DataFrame) -> DataFrame:
        """Take in client profiles whose id isn't known yet; later intake matches leads against them too."""
        new = cut_lineage(profiles.join(self.tables().client_profiles.select("id"), "id", "left_anti").select(*profiles.columns), "new-clients")
        audit = client_audit_rows(normalize_clients(new)).join(new.select(F.col("id").alias("entity_id"), "created_at"), "entity_id")
        return self.finish({"client_profiles": new, "audit_logs": self._numbered("audit_logs", audit)})["client_profiles"]

    def offer_to_new_clients(self, profiles: DataFrame) -> DataFrame:
        """Take in client profiles and give them the free leads that they fit better than the clients known so far.

        A lead is free while its outreach waits for approval and it is neither converted nor
        unfit. One row per lead that changes: lead_id, old and new client and fit, priority.
        """
        free = cut_lineage(self.leads().where("outreach_status = 'Needs approval' and status not in ('Converted', 'Not Fit')")
                           .select("id", "category", "city", "context", "budget"), "free-leads")
        old = best_client(free, active_profiles(self.tables().client_profiles), "id").select(
            "id", F.col("matched_client_id").alias("old_client_id"), F.col("client_fit").alias("old_fit"))
        self.take_clients(profiles)
        scored = score_leads(free, active_profiles(self.tables().client_profiles), "id").join(old, "id")
        scored = cut_lineage(scored.where(~F.col("matched_client_id").eqNullSafe(F.col("old_client_id"))), "new-matches")
        if not scored.isEmpty():
            leads = self.leads()
            written = scored.withColumn("match_reasons", F.array_join("match_reasons", "\n")).select("id", F.struct(*MATCH_COLUMNS).alias("_new"))
            changed = leads.join(written, "id", "left").select(
                *[F.coalesce(f"_new.{c}", c).alias(c) if c in MATCH_COLUMNS else F.col(c) for c in leads.columns])
            note = F.concat(F.lit("Recommended "), F.col("matched_client_name"), F.lit(" at "), F.col("match_score"), F.lit("% match. "),
                            F.array_join("match_reasons", " "))
            last = profiles.agg(F.max("created_at")).first()[0]
            events = scored.select(F.col("id").alias("lead_id"), F.lit(R.SYSTEM_ACTOR).alias("actor"), F.lit("client_match").alias("event_type"),
                                   note.alias("note"), F.lit(last).alias("created_at"))
            self.finish({"leads_snapshot": changed, "tasks_snapshot": self.tasks(), "lead_events": self._numbered("lead_events", events)})
        return scored.select(F.col("id").alias("lead_id"), "old_client_id", "old_fit", F.col("matched_client_id").alias("new_client_id"),
                             F.col("client_fit").alias("new_fit"), "priority")

    def export(self, folder: str, actor: str = "system") -> None:
        """Write the lead and task exports and the daily report of the store to a new folder, and log the exports."""
        tables = self.tables()
        write_export(lead_csv_export(self.spark, tables), os.path.join(folder, "leads_csv"))
        write_export(task_csv_export(self.spark, tables), os.path.join(folder, "tasks_csv"))
        write_daily_report(daily_report(self.spark, tables), os.path.join(folder, "daily_report"))
        at = tables.audit_logs.agg(F.max("created_at")).first()[0]
        rows = export_audit_row(self.spark, "leads", actor, at).unionByName(export_audit_row(self.spark, "tasks", actor, at))
        self.finish({"audit_logs": self._numbered("audit_logs", rows)})


def _processed(df: DataFrame, origin: str, key: str) -> DataFrame:
    return df.select(F.lit(origin).alias("origin"), F.col(key).cast("long").alias("source_id"))


def take_all(store: LeadStore) -> DataFrame:
    """Pushed payloads, then files, then feeds, so that repeats are found across sources."""
    rows = [take() for take in (store.take_payloads, store.take_uploads, store.take_feeds)]
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).select(*OUTCOME_COLUMNS)


def route_high_priority(store: LeadStore, outcomes: DataFrame, owner: str = "Duty desk", actor: str = "Lead automation") -> DataFrame:
    """Assign the created leads of high priority among ``outcomes`` to ``owner`` and approve their outreach."""
    log = store.cat.lead_commands
    urgent = outcomes.where("outcome = 'created' and priority = 'High'").select("lead_id", F.explode(F.array(F.lit("assign"), F.lit("approve"))).alias("op"))
    last = log.agg(F.max("issued_at")).first()[0]
    values = {"seq": 2 * F.col("lead_id") + (F.col("op") == "approve").cast("long"), "op": F.col("op"), "target_id": F.col("lead_id"),
              "owner": F.lit(owner), "actor": F.lit(actor), "issued_at": F.lit(last)}
    return store.apply_commands(urgent.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in log.schema]), "routing")


def owner_pipeline(leads: DataFrame, tasks: DataFrame) -> DataFrame:
    """Leads, qualified and converted ones, their value and open tasks of every owner."""
    reached = F.col("status").isin("Qualified", "Contacted", "Follow-up", "Converted")
    rows = leads.select("owner", F.lit(1).alias("leads"), reached.cast("int").alias("qualified"), (F.col("status") == "Converted").cast("int").alias("converted"),
                        F.col("budget").alias("opportunity_value")).unionByName(
        tasks.select("owner", (~F.col("status").eqNullSafe("Closed")).cast("int").alias("open_tasks")), allowMissingColumns=True)
    return rows.groupBy("owner").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                                       for c in ("leads", "qualified", "converted", "opportunity_value", "open_tasks")])
