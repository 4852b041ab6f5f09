"""Which labelled rows a classifier may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def held_out(doc_id: Column) -> Column:
    """Every fifth document by the checksum of its id is kept for tests, and so are null ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def sample_ids(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` different ids that a classifier may learn from, the same ones in every run."""
    return rows.where(~held_out(F.col("doc_id"))).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
