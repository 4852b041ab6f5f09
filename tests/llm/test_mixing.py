"""Source mixes: targets against a water-filling loop, and what is taken of each source."""

from collections import defaultdict

import pytest

from leadmill.llm import mixing


def expected_targets(sizes, weights=(5, 2, 1), repeats=3):
    """Share by weight, cap what is above its limit, and share the excess again until none is."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in capped]
        left, parts = total - sum(capped.values()), sum(weight[s] for s in open_)
        share = {s: left * weight[s] / parts for s in open_}
        over = [s for s in open_ if share[s] > repeats * sizes[s]]
        if not over:
            return capped | share
        capped |= {s: repeats * sizes[s] for s in over}


def documents(spark, rows):
    return spark.createDataFrame([(i, s, "w " * n if n is not None else None, 0) for i, (s, n) in enumerate(rows)],
                                 "doc_id long, source string, text string, size int")


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 500, "c": 400}, {"b": 3, "A": 2, "ä": 1000, None: 50, "": 7}, {"only": 5}, {"a": 0, "b": 9}])
def test_budgets_are_met(spark, sizes):
    rows = [(s, 1) for s, n in sizes.items() for _ in range(n)] + [(s, 0) for s in sizes] + [("a" if "a" in sizes else None, None)] * (len(sizes) > 2 and None in sizes or "a" in sizes)
    docs = documents(spark, rows)
    wanted, taken = expected_targets(sizes), defaultdict(int)
    result = mixing.allot(docs).collect()
    assert len(result) == len(rows)
    for r in result:
        taken[r.source] += r.taken
        assert r.target == pytest.approx(wanted[r.source], abs=1e-6) and r.source_size == sizes[r.source]
        assert 0 <= r.taken <= 3 * r["size"]
    for s in sizes:
        assert abs(taken[s] - wanted[s]) <= 1
    assert sorted(map(str, mixing.allot(docs.repartition(5)).collect())) == sorted(map(str, result))


def test_mixed_documents_hold_the_taken_words(spark):
    docs = documents(spark, [("a", 7), ("b", 40), ("b", 5), ("c", 3), (None, 2), ("b", None), ("b", 0)])
    taken = {r.doc_id: r.taken for r in mixing.allot(docs).collect()}
    words = defaultdict(int)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.split())
    assert dict(words) == {i: n for i, n in taken.items() if n}


def test_rows_without_an_id_of_their_own_are_taken_each_by_itself(spark):
    sizes = [("a", n) for n in (0, 3, 4, 4, 9, 30)] + [("b", n) for n in (0, 5, 5, 5, 25, 60)] + [("c", 50)]
    # Made-up words tell the texts apart, but for one row that is there twice.
    rows = [(i % 2 or None, s, " ".join([f"{s}{n}"] * n)) for i, (s, n) in enumerate(sizes)] + [(None, "b", "b60 " * 60)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    wanted, taken = defaultdict(int), defaultdict(int)
    for r in mixing.allot(docs).collect():
        wanted[r.source] += r.taken
    mixed = mixing.mix(docs).collect()
    for r in mixed:
        taken[r.source] += len(r.text.split())
    assert taken == wanted
    # Only the last document of a source is cut.
    assert sum((r.doc_id, r.source, r.text) not in rows for r in mixed) <= 3
    assert sorted(map(str, mixing.mix(docs.repartition(5)).collect())) == sorted(map(str, mixed))


def test_empty_table(spark):
    nothing = documents(spark, [("a", 1)]).limit(0)
    assert mixing.allot(nothing).collect() == [] and mixing.mix(nothing).collect() == []
