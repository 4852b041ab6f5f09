"""Exact copies against grouping by the normalised text in Python."""

import hashlib
import re
from collections import defaultdict

from conftest import data_dir
from leadmill.llm import exact_dedup, queries


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}


def test_small_rows(spark):
    rows = [(5, "a  b"), (2, "a\t\nb"), (9, "a b "), (3, None), (4, ""), (7, " "), (8, " "), (1, "x" * 300_000), (10, "x" * 300_000),
            (-3, "neg"), (6, "neg")] + [(i, "copy") for i in range(100, 600)]
    docs = spark.createDataFrame([(i, t, t) for i, t in rows], "doc_id long, text string, _text string")
    assert {tuple(r) for r in exact_dedup.group_copies(docs).collect()} == expected(rows)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r[0] for r in expected(rows) if r[3])


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    rows = exact_dedup.group_copies(docs).collect()
    assert sorted((r.group_size, r.kept) for r in rows) == [(2, False), (2, True), (3, False), (3, False), (3, True)]
    assert sorted(r.text for r in exact_dedup.drop_copies(docs).collect()) == ["a", "b"]


def test_empty_table(spark):
    assert exact_dedup.group_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_stored_documents(spark):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").collect()]
    assert {tuple(r) for r in queries.document_copies(spark, data_dir("sf0.01")).collect()} == expected(rows)
