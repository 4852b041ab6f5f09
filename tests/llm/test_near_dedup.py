"""Weighted MinHash and near-duplicate classes against a comparison of all pairs."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from leadmill.llm import near_dedup
from leadmill.llm.components import components


def phrases(text):
    words = (text or "").split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def expected_classes(rows):
    """Smallest id of everything that a chain of similar texts connects."""
    of, bags = {i: i for i, _ in rows}, {i: phrases(t) for i, t in rows}
    ids = list(of)
    for i in ids:
        for j in ids:
            if i < j and (bags[i] == bags[j] if not bags[i] or not bags[j] else similarity(bags[i], bags[j]) >= 0.8):
                a, b = sorted((of[i], of[j]))
                of = {k: a if v == b else v for k, v in of.items()}
    return of


def documents():
    """Made-up texts: originals with lightly and heavily changed copies, repeated lines, and odd ones."""
    rng, texts = random.Random(5), [None, "", " \n", "a", "a", "a b c d", "a  b c d ", "a b c", "a b c d e"]
    for _ in range(12):
        words = [str(rng.randrange(5000)) for _ in range(rng.choice([30, 120, 400]))]
        texts.append(" ".join(words))
        for changes in (1, 1, 2, 3, 5, 30):
            copy = list(words)
            for at in rng.sample(range(len(copy)), min(changes, len(copy))):
                copy[at] = str(rng.randrange(5000))
            texts.append(" ".join(copy))
    line = "one two three four five six seven "
    texts += [line * n for n in (10, 11, 12, 30, 31, 90)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_classes_match_all_pairs(spark):
    rows = documents()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, node int")
    found = {r.doc_id: r for r in near_dedup.near_classes(docs).collect()}
    wanted = expected_classes(rows)
    assert {i: r.class_id for i, r in found.items()} == wanted
    sizes = Counter(wanted.values())
    assert all(r.class_size == sizes[r.class_id] and r.kept == (i == r.class_id) for i, r in found.items())
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(wanted.values()))


def test_signatures_estimate_the_weighted_similarity():
    rng = random.Random(1)
    a = Counter({k: rng.randrange(1, 20) for k in range(300)})
    b = Counter({k: n + rng.randrange(0, 6) for k, n in a.items() if k > 40})
    slots = 20_000
    hashed = [near_dedup.signatures(np.zeros(len(c), np.int64), near_dedup.words.mix(np.array(list(c), np.uint64)),
                                    np.array(list(c.values())), 1, slots)[0] for c in (a, b)]
    assert np.mean(hashed[0] == hashed[1]) == pytest.approx(similarity(a, b), abs=0.015)


def test_exact_similarity_of_texts():
    left, right = ["a b c d e f", "", "x y", "a b c d e a b c d e"], ["a b c d e g", "", "x y", "a b c d e"]
    got = near_dedup.similarities(pa.array(left), pa.array(right))
    assert got == pytest.approx([similarity(phrases(a), phrases(b)) for a, b in zip(left, right)])


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(2, text), (2, text), (None, text), (None, "zzz")], "doc_id long, text string")
    assert sorted(near_dedup.near_classes(docs).collect(), key=str) == sorted(
        [(2, 2, 3, True), (2, 2, 3, True), (None, 2, 3, False), (None, None, 1, True)], key=str)
    assert near_dedup.near_classes(docs.limit(0)).collect() == []
    assert sorted(near_dedup.drop_near_copies(docs).collect(), key=str) == sorted([(2, text), (2, text), (None, "zzz")], key=str)


def test_other_texts_under_the_id_of_a_copy_stay(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text), (5, f" {text}\n"), (5, "zzz"), (5, None), (None, text), (None, "yyy")], "doc_id long, text string")
    assert sorted(near_dedup.drop_near_copies(docs).collect(), key=str) == sorted([(1, text), (5, "zzz"), (5, None), (None, "yyy")], key=str)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 180)] + [(300, 150), (7, 7), (900, 900)]
    links = chain + star
    rng.shuffle(links)
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 180)}, 300: 100}
