"""Per-key ordered computations that stay parallel when one key holds a large share of rows.

A plain window partitioned by a hot key sends all of that key's rows to one task.
Here the order is cut into buckets: a (key, bucket) group is bounded by the bucket
width, per-bucket summaries are small, and only those summaries are scanned per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# Width of an order bucket, in units of the order column.
DEFAULT_BUCKET_WIDTH = 1 << 14


def prior_max(df: DataFrame, keys: list[str], order: str, value: Column | str, out: str,
              bucket_width: int | None = None, then: str | None = None) -> DataFrame:
    """Add ``out``: the max of ``value`` over earlier rows (smaller ``order``) of the same key.

    ``order`` is a unique long within a key, or ``then`` orders rows that share one; in that case a later
    row must have a larger ``value``. NULL values are ignored; NULL when no earlier row has one.
    """
    value = F.col(value) if isinstance(value, str) else value
    b = F.floor(F.col(order) / F.lit(bucket_width or DEFAULT_BUCKET_WIDTH)).cast("long")
    rows = df.withColumn("_bucket", b).withColumn("_val", value)
    per_bucket = rows.groupBy(*keys, "_bucket").agg(F.max("_val").alias("_bmax"))
    earlier_buckets = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "_bucket", F.max("_bmax").over(earlier_buckets).alias("_carry"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(order, *[then] if then else []).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_within", F.max("_val").over(within))
    return (rows.join(carry, [*keys, "_bucket"], "left")
            .withColumn(out, F.greatest("_carry", "_within"))
            .drop("_bucket", "_val", "_carry", "_within"))


def running_sum(df: DataFrame, keys: list[str], order: str, value: str, out: str, bucket_width: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same key up to this one; rows with equal ``order`` count together."""
    rows = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_width or DEFAULT_BUCKET_WIDTH)).cast("long"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = rows.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_sum")).select(
        *keys, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carry"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("_within", F.sum(value).over(within)).join(carry, [*keys, "_bucket"])
            .withColumn(out, (F.col("_carry") + F.col("_within")).cast("bigint")).drop("_bucket", "_within", "_carry"))


def ordered_concat(df: DataFrame, keys: list[str], order: str, text: str, out: str, sep: str = "\n",
                   bucket_width: int | None = None) -> DataFrame:
    """Per key, the ``text`` values joined by ``sep`` in ``order``; one row per key.

    Two levels: bounded (key, bucket) groups are joined first, then the per-key list of
    bucket texts (one entry per bucket) is joined in bucket order.
    """
    b = F.floor(F.col(order) / F.lit(bucket_width or DEFAULT_BUCKET_WIDTH)).cast("long")
    parts = (df.withColumn("_bucket", b)
             .groupBy(*keys, "_bucket")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, text))),
                                           lambda x: x[text]), sep).alias("_piece")))
    return (parts.groupBy(*keys)
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_bucket", "_piece"))),
                                          lambda x: x["_piece"]), sep).alias(out)))
