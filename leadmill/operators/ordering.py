"""Global positions (1, 2, ...) for a total order without a single-task window.

Rows are range-partitioned on the order (balanced by sampling, and the order is total,
so no range is hot), sorted within each partition and numbered inside the partition;
partition id and number are written once with the rows (a lineage cut), and each row
is shifted by the row count of all earlier partitions (a table of one row per
partition). Writing first means the counts and the rows come from the same partitioning
even if the sampling of the range exchange would differ on a recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from leadmill.session import cut_lineage

_PARTITION_SHIFT = 1 << 33


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order`` (which must be a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id() - F.col("_pid").cast("long") * _PARTITION_SHIFT),
        "positioned")
    counts = ranged.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    # offsets has one row per partition: a proven bound, so it is broadcast.
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_idx") + 1).cast("bigint"))
            .drop("_pid", "_idx", "_off"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position (a top-k, then a tiny window)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def priority_rank(c: str = "priority") -> Column:
    """Exactly 'High' first, exactly 'Medium' second, anything else third."""
    return F.when(F.col(c) == "High", 0).when(F.col(c) == "Medium", 1).otherwise(2)


def exclusive_prefix_sum(df: DataFrame, order: list[Column], value: str, out: str,
                         partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows before this one in ``order`` (a total order).

    Works like ``with_position``: range partitions written once, a running sum inside each
    partition, shifted by the totals of earlier partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *order).withColumn("_pfx_pid", F.spark_partition_id()), "prefixed")
    totals = ranged.groupBy("_pfx_pid").agg(F.sum(value).alias("_pfx_total"))
    offsets = totals.select("_pfx_pid", F.coalesce(F.sum("_pfx_total").over(
        Window.orderBy("_pfx_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_pfx_offset"))
    inside = Window.partitionBy("_pfx_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # offsets has one row per partition: a proven bound, so it is broadcast.
    return (ranged.withColumn("_pfx_before", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(F.broadcast(offsets), "_pfx_pid")
            .withColumn(out, (F.col("_pfx_offset") + F.col("_pfx_before")).cast("bigint"))
            .drop("_pfx_pid", "_pfx_before", "_pfx_offset"))
