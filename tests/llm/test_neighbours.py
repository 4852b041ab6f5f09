"""Neighbours found through graphs against the products with all vectors."""

import math

import numpy as np

from conftest import data_dir
from leadmill.llm import graph, neighbours, queries


def brute_force(rows, k, chosen):
    usable = {i: v for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    ids, matrix = np.array(sorted(usable)), np.array([usable[i] for i in sorted(usable)], dtype=float)
    result = {}
    for q in filter(chosen, usable):
        scores = matrix @ np.array(usable[q], dtype=float)
        order = [i for i in np.lexsort((ids, -np.round(scores, 9))) if ids[i] != q][:k]
        result[q] = [(int(ids[i]), scores[i]) for i in order]
    return result


def recall(found, wanted, k):
    hits = total = 0
    for q, best in wanted.items():
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, len(best) + 1))
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        hits += len({r.vec_id for r in own} & {i for i, _ in best})
        total += len(best)
    assert {r.query_id for r in found} == {q for q, best in wanted.items() if best}
    return hits / max(1, total)


def test_stored_vectors(spark):
    for folder in (data_dir("sf0.1"), data_dir("odd")):
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        found = queries.nearest_vectors(spark, folder).collect()
        assert recall(found, brute_force(rows, 20, lambda i: i % 20 == 0), 20) >= 0.95


def test_many_copies_of_a_vector_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(400)] + [(i, [1.0, 2.0] * 4) for i in range(400, 900)]
    rows += [(900, None), (901, [0.0] * 8), (902, [float("nan")] + [1.0] * 7), (903, [None] + [1.0] * 7), (904, []), (None, [1.0] * 8), (905, [float("inf")] * 8)]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, node int")
    found = neighbours.search(neighbours.build_index(vectors, 5, shard_rows=150), vectors.where("vec_id % 50 = 0"), 5).collect()
    wanted = brute_force(rows, 5, lambda i: i % 50 == 0)
    assert recall(found, wanted, 5) > 0.98
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 400] == [i for i, _ in wanted[400]]


def test_few_vectors_and_other_lengths(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [1.0, 1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.search(neighbours.build_index(vectors, 20), vectors, 20)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 0.5), (1, 1, 0, 0.5)]
    empty = vectors.limit(0)
    assert neighbours.search(neighbours.build_index(empty, 20), empty, 20).collect() == []


def test_graph_finds_neighbours_in_clusters():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 32))
    vectors = (centres[rng.integers(0, 60, 6000)] + 0.3 * rng.normal(size=(6000, 32))).astype(np.float32)
    asked = vectors[:300]
    found = graph.nearest(graph.levelled(vectors), graph.build(graph.levelled(vectors)), asked)
    best = np.argsort(-(asked @ vectors.T), axis=1)[:, :20]
    assert np.mean([len(set(f) & set(b)) / 20 for f, b in zip(found.tolist(), best.tolist())]) > 0.95
