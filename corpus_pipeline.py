"""A training corpus from raw documents, in stages that each work on what the one before kept.

Toxic documents go first, then exact and near copies; the sources are mixed to their
weights, and the texts that are left become token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadmill.llm import bpe, exact_dedup, mixing, near_dedup, toxicity
from leadmill.llm.queries import tokenizer_file
from leadmill.session import scratch_path, ship_package


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model, learned from the labelled ones, doesn't find toxic."""
    model = toxicity.fit(docs, spark.read.parquet(os.path.join(folder, "labels.parquet")))
    return toxicity.drop_toxic(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of similar texts."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of each source up to its share of all words, repeated where a source is too small."""
    return mixing.mix(docs).withColumn("n_chars", F.char_length("text").cast("long"))  # some texts are cut


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids."""
    return bpe.encode(docs, tokenizer_file())


STAGES = [("toxicity", remove_toxic), ("exact dedup", remove_copies), ("near dedup", remove_near_copies),
          ("source mix", mix_sources), ("token encoding", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written and read again."""
    ship_package(spark)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
