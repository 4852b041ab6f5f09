"""Mix the documents of several sources to target weights, counted in words.

Every document gets a random place in its source, drawn by hashing its id, so a source's
budget is met by taking its documents in that order until the budget is used up. Places
are split into equal ranges per source; a range's start in the source is the sum of the
ranges before it, so a source with most of the rows is summed by many tasks. Only
DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from leadmill.llm.lineage import stored
from leadmill.session import cut_lineage


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """The words to take from each source, from rows of ``_source`` and ``source_size``.

    Sources in code point order (null last) have the given weights in turn. Together they
    take as many words as there are. A source gives at most ``max_repeats`` times its
    size, and what is above that is shared among the others by weight. This is the level
    at which the sum of ``min(weight * level, cap)`` meets the total, and a source is
    capped if the sum at its own cap's level doesn't exceed the total.
    The table of sources has one row for each, so one task orders it.
    """
    place = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
    rows = sources.withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights)))
    rows = rows.withColumn("_cap", F.col("source_size") * F.lit(float(max_repeats))).withColumn("_level", F.col("_cap") / F.col("_weight"))
    everything = Window.partitionBy()
    reached = Window.orderBy("_level").rangeBetween(Window.unboundedPreceding, 0)
    total = F.sum("source_size").over(everything)
    above = F.sum("_weight").over(everything) - F.sum("_weight").over(reached)
    rows = rows.withColumn("_total", total).withColumn(
        "_capped", F.sum("_cap").over(reached) + F.col("_level") * above <= F.col("_total"))
    left = F.col("_total") - F.coalesce(F.sum(F.when(F.col("_capped"), F.col("_cap"))).over(everything), F.lit(0.0))
    share = F.col("_weight") / F.sum(F.when(~F.col("_capped"), F.col("_weight"))).over(everything)
    return rows.select("_source", "source_size", F.when(F.col("_capped"), F.col("_cap")).otherwise(
        F.least(left * share, F.col("_cap"))).alias("target"))


def allot(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, doc_id: str = "doc_id",
          text: str = "text", source: str = "source") -> DataFrame:
    """One row per document with the number of its words that the mix takes, repeats counted.

    Columns: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (words wanted of
    its source) and ``taken``. A source that wants more than it has is taken whole as often
    as it fits; the rest is taken from its documents in random order, the last one in part.
    Documents without words get 0, null sources are a source of their own, repeated rows
    count each, and an empty table gives an empty result. The same input gives the same mix.
    """
    return _allot(docs, weights, max_repeats, doc_id, text, source, [])


def _allot(docs: DataFrame, weights: Sequence[float], max_repeats: int, doc_id: str, text: str, source: str, also: list[str]) -> DataFrame:
    """``allot`` with the columns ``also`` of ``docs``, which order documents of the same id."""
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), *also)
    # Null sources get a key too, so that they join like others.
    key = F.concat(F.when(F.col("source").isNull(), "null").otherwise("name "), F.coalesce("source", F.lit("")))
    place = F.xxhash64(F.col("doc_id"), F.lit("mix"))
    rows = stored(rows.withColumn("_key", key).withColumn("_place", place).withColumn(
        "_range", F.floor((F.shiftrightunsigned("_place", 33) / F.lit(float(1 << 31))) * ranges).cast("int")))

    parts = stored(rows.groupBy("_key", "_range").agg(F.sum("size").alias("_n"), F.first("source").alias("_source")))
    before = F.coalesce(F.sum("_n").over(Window.partitionBy("_key").orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    sources = parts.groupBy("_key").agg(F.sum("_n").alias("source_size"), F.first("_source").alias("_source"))
    wanted = targets(sources.select("_source", "source_size"), weights, max_repeats)
    wanted = wanted.select(F.concat(F.when(F.col("_source").isNull(), "null").otherwise("name "), F.coalesce("_source", F.lit(""))).alias("_key"),
                           "source_size", "target")
    starts = parts.select("_key", "_range", before.alias("_start")).join(wanted, "_key")

    inside = Window.partitionBy("_key", "_range").orderBy("_place", "doc_id", *also, "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(starts, ["_key", "_range"])
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - whole * F.col("source_size") - F.col("_start") - F.col("_inside")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), *also)


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, doc_id: str = "doc_id",
        text: str = "text", source: str = "source") -> DataFrame:
    """The mixed documents: a row for each time that one is taken, with all its columns.

    A document taken in part keeps its first words, joined by one space. Documents of which
    nothing is taken are left out, and so are documents without words. Every row counts by
    itself, also if its id is null or repeated.
    """
    # Ids may be null or repeated, so rows get numbers, which are stored to stay the same.
    rows = cut_lineage(docs.withColumn("_text", F.xxhash64(text)).withColumn("_row", F.monotonically_increasing_id()), "numbered")
    taken = _allot(rows, weights, max_repeats, doc_id, text, source, ["_text", "_row"]).where("taken > 0").select(
        "_row", F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    rows = rows.join(taken, "_row")
    copies = F.ceil(F.col("_taken") / F.col("_size")).cast("int")
    rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
    left = (F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")).cast("int")
    words = F.regexp_extract_all(F.col(text), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.when(left < F.col("_size"), F.array_join(F.slice(words, 1, left), " ")).otherwise(F.col(text))
    return rows.withColumn(text, cut).select(*docs.columns)
