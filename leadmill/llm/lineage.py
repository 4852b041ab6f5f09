"""Reliable checkpoints in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadmill.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder.

    A lost executor loses none of it, and Spark removes the files when the result is no
    longer used (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    context = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return df.checkpoint()
