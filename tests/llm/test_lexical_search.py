"""The best documents of each query against scores of all documents, computed one by one."""

import math
import random
import re
from collections import Counter

import pytest

from leadmill.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def by_hand(docs, queries, k):
    counted = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
    asked, result = {}, set()
    for item, text in queries:
        asked.setdefault(item, set()).update(terms(text))
    for item, wanted in asked.items():
        scores = []
        for i, c in counted:
            norm = 50 + 50 * sum(c.values()) * n_docs // n_terms if n_terms else 0
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * norm)) for t in wanted if t in c)
            scores += [(-score, i is None, i or 0, i)] if score else []
        result |= {(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:k], 1)}
    return result


def search(spark, docs, queries, k):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, terms string, n int").repartition(3)
    queries = spark.createDataFrame(queries, "item_id string, text string")
    found = [tuple(r) for r in lexical_search.search(docs, queries, k).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("first_read, terms_at_once, marks_at_once", [(1, 200_000, 50_000_000), (64, 8, 50_000_000), (2, 200_000, 200)])
def test_same_as_scoring_every_document(spark, monkeypatch, first_read, terms_at_once, marks_at_once):
    monkeypatch.setattr(lexical_search, "FIRST_READ", first_read)
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", terms_at_once)
    monkeypatch.setattr(lexical_search, "MARKS_AT_ONCE", marks_at_once)
    draw = random.Random(5)
    words = ["the", "The", "fox", "ÉCOLE", "école", "42", "x1", "漢字", *(f"w{i}" for i in range(30))]
    docs = [(i, " ".join(draw.choice(words[:draw.choice([4, 38])]) for _ in range(draw.randrange(30)))) for i in range(300)]
    docs += [(1000 + i, "fox 42 the") for i in range(40)]  # ties beyond the last rank
    docs += [(2000, None), (2001, ""), (2002, "fox " * 5000), (None, "fox 42"), (-5, "fox 42")]
    queries = [("a", "The fox, 42!"), ("b", "école w1 w2 w3 w4 w5"), ("c", None), ("d", "unheard-of"), ("e", "the"), ("a", "w7"), ("f", " ".join(words))]
    assert search(spark, docs, queries, 10) == by_hand(docs, queries, 10)


def test_empty_tables(spark):
    assert search(spark, [], [("a", "fox")], 5) == set() == search(spark, [(1, "fox")], [], 5)
