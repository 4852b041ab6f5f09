"""Shards: equal sizes, numbered rows, and equal texts together where they fit."""

import zlib
from collections import defaultdict

import pytest

from leadmill.llm import sharding


def placed(spark, rows, shards):
    docs = spark.createDataFrame([(i, t, -1, "x") for i, t in rows], "doc_id long, text string, shard int, size string")
    result = sharding.assign(docs, shards).collect()
    assert len(result) == len(rows)
    sizes, slots = [0] * shards, defaultdict(list)
    texts = sorted((i is None, i or 0, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    assert texts == sorted((r.doc_id is None, r.doc_id or 0, r["size"], r.text_crc32) for r in result)
    for r in result:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        assert r.law == "bytes" and r.grown_shard is None
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return result, sizes


def cut(result):
    groups = defaultdict(set)
    for r in result:
        groups[r["size"], r.text_crc32].add(r.shard)
    return sum(len(s) > 1 for s in groups.values())


def test_groups_stay_together_in_even_shards(spark):
    rows = [(i, f"text {i * i} " * (i % 40 + 1)) for i in range(1500)] + [(2000 + i, f"copy of {i // 5} " * 9) for i in range(600)]
    result, sizes = placed(spark, rows, 8)
    assert cut(result) == 0
    assert max(sizes) - min(sizes) <= 0.01 * sum(sizes) / 8


@pytest.mark.parametrize("copies", [400, 1200])
def test_group_larger_than_a_shard_is_split(spark, copies):
    rows = [(i, "the same text") for i in range(copies)] + [(5000 + i, f"other {i:04}") for i in range(1200 - copies)]
    result, sizes = placed(spark, rows, 8)
    assert max(sizes) - min(sizes) <= 2 * 14
    if copies == 400:  # a third of all rows needs more than two shards and should not be in all
        assert len({r.shard for r in result if r["size"] == 14 and r.text_crc32 == zlib.crc32(b"the same text")}) < 8


def test_odd_rows(spark):
    rows = [(None, None), (None, ""), (1, "a"), (1, "a"), (1, "b"), (None, "é" * 100_000), (7, "漢")] + [(None, "z")] * 50
    placed(spark, rows, 4)
    assert placed(spark, [], 4)[0] == []
