"""Shared pieces of the micro-batch jobs: the file stream source and idempotent batch outputs.

Every batch writes its outputs to ``<state>/<name>/batch=<id>/attempt=<uuid>``; nothing
is overwritten or removed. Readers take one committed attempt (one with a success
marker) per batch, so a batch replayed after a restart is counted once: its attempts
hold the same rows, because state of earlier batches is read with ``batch < id`` and a
replay sees exactly what the first attempt saw. Progress (source offsets, committed
batches) is Spark's own streaming checkpoint under the same folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

# A backlog is taken in batches of about this size, however many files it has: a batch has fixed costs.
BATCH_BYTES = 512 << 20


def stream_table(spark: SparkSession, root: str, name: str, max_bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Read a stored table as a stream of its Parquet files (a table file or a folder of files).

    A batch takes files up to ``max_bytes_per_batch`` together, and one file at least.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    hpath, fs = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()] if fs.exists(hpath) else []


def write_batch(df: DataFrame, state: str, name: str, batch_id: int) -> None:
    """Write one attempt of one batch's rows of an output (earlier attempts stay as they are)."""
    df.write.parquet(os.path.join(state, name, f"batch={batch_id}", f"attempt={uuid.uuid4().hex}"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_batches(spark: SparkSession, state: str, name: str) -> dict[int, str]:
    """Batch id -> path of its first committed attempt."""
    root = os.path.join(state, name)
    if not path_exists(spark, root):
        return {}
    hroot, fs = _fs(spark, root)
    out = {}
    for st in fs.listStatus(hroot):
        batch = st.getPath().getName()
        if not (st.isDirectory() and batch.startswith("batch=")):
            continue
        attempts = sorted(a.getPath().toString() for a in fs.listStatus(st.getPath())
                          if a.isDirectory() and a.getPath().getName().startswith("attempt="))
        for attempt in attempts:
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(attempt + "/_SUCCESS")):
                out[int(batch.split("=", 1)[1])] = attempt
                break
    return out


def read_batches(spark: SparkSession, state: str, name: str, schema: StructType | str,
                 before: int | None = None, only: int | None = None) -> DataFrame:
    """One committed attempt per batch of an output (only batches before ``before``, or only ``only``)."""
    batches = committed_batches(spark, state, name)
    paths = [p for b, p in sorted(batches.items())
             if (before is None or b < before) and (only is None or b == only)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*paths)


def latest_batch(spark: SparkSession, state: str, name: str, before: int) -> DataFrame | None:
    """The committed rows of the highest batch below ``before``, or None."""
    earlier = [b for b in committed_batches(spark, state, name) if b < before]
    if not earlier:
        return None
    return spark.read.parquet(committed_batches(spark, state, name)[max(earlier)])


def first_deliveries(spark: SparkSession, state: str, name: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """A row for each seq of a batch that no earlier batch has written to the output ``name``.

    Of what was written, only files that reach into the batch's range of seqs are read.
    """
    low, high = batch.agg(F.min("seq"), F.max("seq")).first()
    done = read_batches(spark, state, name, "seq bigint", before=batch_id).select("seq").where(F.col("seq").between(low, high))
    return batch.dropDuplicates(["seq"]).join(done, "seq", "left_anti")


def run_available(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(handler).outputMode(output_mode).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
