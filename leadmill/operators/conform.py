"""Lifting a lead snapshot written under an older schema to the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Current lead columns, in order, with their types and the default an absent column takes.
LEAD_SCHEMA = (
    ("id", "bigint", None), ("source", "string", ""), ("category", "string", ""), ("city", "string", ""),
    ("context", "string", ""), ("urgency", "int", 0), ("budget", "bigint", 0), ("client_fit", "int", 0),
    ("priority", "string", ""), ("explanation", "string", ""), ("matched_client_id", "bigint", None),
    ("outreach_status", "string", ""), ("outreach_draft", "string", ""), ("status", "string", ""),
    ("notes", "string", ""), ("next_action", "string", ""), ("owner", "string", "Unassigned"),
    ("attachment_name", "string", ""), ("attachment_path", "string", ""), ("attachment_type", "string", ""),
    ("source_url", "string", ""), ("raw_source_text", "string", ""), ("detected_intent", "string", ""),
    ("urgency_label", "string", ""), ("estimated_value", "bigint", 0), ("contact_info", "string", ""),
    ("match_score", "int", 0), ("match_reasons", "string", ""), ("workflow_state", "string", "Awaiting approval"),
    ("duplicate_probability", "int", 0), ("spam_probability", "int", 0), ("created_at", "timestamp_ntz", None),
    ("updated_at", "timestamp_ntz", None),
)


def conform_leads(df: DataFrame) -> DataFrame:
    """All current lead columns in order and type; absent ones take their defaults."""
    present = set(df.columns)
    cols = []
    for name, dtype, default in LEAD_SCHEMA:
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(default).cast(dtype).alias(name))
    return df.select(*cols)
