"""Lead operations on Spark.

Intake of pushed JSON leads, uploaded CSV files and fetched RSS/Atom documents;
validation, deduplication, rule-based text signals, client matching and scoring;
bulk application of lifecycle commands; queues, KPIs, reports and exports.
Every job is a DataFrame -> DataFrame function over whole tables or streams.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
