"""Corpus jobs over a folder of stored tables, one function each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from leadmill.llm import (bpe, divergence, exact_dedup, lexical_search, mixing, near_dedup, neighbours, quality, repeated_passages, sharding,
                          toxicity, warc)
from leadmill.llm.labelled import held_out
from leadmill.session import cut_lineage, scratch_path, ship_package


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table; the package reaches the Python workers with it."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The vocabulary of the token jobs, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; number of tokens and digests of ids and text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    coded = bpe.encode(docs, tokenizer_file()).select("doc_id", "token_ids")
    back = bpe.decode(coded, tokenizer_file())
    return back.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which one of them stays."""
    return exact_dedup.group_copies(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of similar texts that each document belongs to, and which one of it stays."""
    return near_dedup.near_classes(_table(spark, folder, "documents"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that are left when passages written earlier are removed."""
    kept = repeated_passages.drop_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from those that are known to be good."""
    docs = _table(spark, folder, "documents")
    model = quality.fit(docs, _table(spark, folder, "labels").where("quality = 1"))
    return _judged(quality.score(docs, model), 0.3)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled ones."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit(docs, _table(spark, folder, "labels"))
    return _judged(toxicity.score(docs, model), toxicity.OFFENDING)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of the sources weighted 5, 2 and 1 in turn."""
    return mixing.allot(_table(spark, folder, "documents")).drop("source")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.search(neighbours.build_index(vectors, 20), vectors.where("vec_id % 20 = 0"), 20)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, index the archives, and read every record back."""
    archives = warc.write(_table(spark, folder, "pages"), scratch_path(spark, "archives"))
    records = warc.read(cut_lineage(warc.index(archives), "archive-index"))
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes",
                          F.coalesce(F.sha1("payload"), F.substring_index("digest", ":", -1)).alias("payload_digest"),
                          "record_type", page("refers_to").alias("refers_to"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each source apart."""
    return divergence.compare_sources(_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents whose words match each benchmark item best."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard for each document: 16 of equal size, with equal texts together where they fit."""
    return sharding.assign(_table(spark, folder, "documents"))
