"""Running totals over very many rows of one key, split over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def total_before(rows: DataFrame, key: str, place: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``key`` that come before in the order of ``place``.

    ``place`` is a hash, so rows spread evenly over its range; it must differ between the rows
    of a key for the order to be the same in every run. The range is cut in equal parts, which
    are summed up by separate tasks, and each part starts with the sum of those before it.
    ``rows`` is read twice, so it should be stored.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("_part", F.floor(F.shiftrightunsigned(place, 33) / F.lit(float(1 << 31)) * parts).cast("int"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(key, "_part").agg(F.sum(value).alias("_sum")).select(
        F.col(key).alias("_key"), F.col("_part").alias("_of"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(key, "_part").orderBy(F.shiftrightunsigned(place, 1), place).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return rows.join(starts, (F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_of"))).withColumn(
        out, (F.col("_start") + F.col("_inside")).cast("long")).drop("_part", "_inside", "_key", "_of", "_start")
