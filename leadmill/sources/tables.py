"""Stored tables, read from one folder of Parquet files named after each table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

TABLES = (
    "app_users", "client_profiles", "intake_payloads", "csv_uploads", "feed_documents",
    "leads", "follow_up_tasks", "lead_events", "audit_logs", "automation_runs",
    "lead_commands", "review_submissions",
)

# Tables whose rows may be delivered twice: rows with equal keys are identical copies.
REDELIVERED_KEY = {"intake_payloads": "seq", "lead_commands": "seq"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table. Redelivered copies are collapsed to one row per key.

    The collapse shuffles on the key into ``spark.sql.shuffle.partitions`` partitions,
    kept as they are so the row-wise parsing that follows runs on all of them.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    key = REDELIVERED_KEY.get(name)
    if key:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(parts, key).dropDuplicates([key])
    return df


def spread(df: DataFrame, key: str) -> DataFrame:
    """Rows dealt out by their key, so that few large rows, such as whole files, are parsed by all tasks and not by the one that reads them."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def read_commands(spark: SparkSession, root: str, *ops: str) -> DataFrame:
    """Distinct lifecycle commands of some kinds; copies are equal, so the kinds are chosen first."""
    return spark.read.parquet(f"{root.rstrip('/')}/lead_commands.parquet").where(F.col("op").isin(*ops)).dropDuplicates(["seq"])


class Catalog:
    """Lazy accessor for the tables of one folder: ``Catalog(spark, root).leads``.

    Opening a catalog applies the SQL settings the jobs rely on to the session
    (see ``leadmill.session.apply_runtime_conf``), whoever built the session. Tables that
    are given by name take the place of the folder's own.
    """

    def __init__(self, spark: SparkSession, root: str, **given: DataFrame):
        from leadmill.session import apply_runtime_conf

        apply_runtime_conf(spark)
        self.spark = spark
        self.root = root
        self.given = given

    def __getattr__(self, name: str) -> DataFrame:
        if name in self.__dict__.get("given", ()):
            return self.given[name]
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def open_tables(spark: SparkSession, root: str | Catalog) -> Catalog:
    """The tables of a folder, or a catalog that is open already, such as that of a lead store."""
    return root if isinstance(root, Catalog) else Catalog(spark, root)
