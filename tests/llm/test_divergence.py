"""Distances between sources against sums over every term, in plain integers."""

import re
from collections import Counter, defaultdict

from leadmill.llm import divergence

SCHEMA = "doc_id long, lang string, source string, text string, n int, term string"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def by_hand(rows, min_docs, top_terms):
    holders, counts, result = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    ranked = lambda values: enumerate(sorted(values, key=lambda v: (-v[1], v[0].encode())), 1)
    for (lang, source), own in counts.items():
        kept = [t for t, n in holders[lang].items() if n >= min_docs]
        sources = {s: c for (of, s), c in counts.items() if of == lang}
        share = lambda c, t: 1 + 10**9 * (c[t] + 1) // (sum(c[x] for x in kept) + len(kept))
        gap = lambda p, q: (p - q) ** 2 // q
        pairs = [(s, sum(gap(share(own, t), share(c, t)) for t in kept)) for s, c in sources.items() if s != source]
        result |= {(lang, source, "pair", item, value, rank) for rank, (item, value) in ranked(pairs)}
        everything = sum(sources.values(), Counter())
        telling = [(t, gap(share(own, t), share(everything, t))) for t in kept if own[t] and share(own, t) > share(everything, t)]
        result |= {(lang, source, "term", item, value, rank) for rank, (item, value) in ranked(telling) if rank <= top_terms}
    return result


def compare(spark, rows, **options):
    docs = spark.createDataFrame([(i % 3, *row, 0, "x") for i, row in enumerate(rows)], SCHEMA)
    found = [tuple(r) for r in divergence.compare_sources(docs, **options).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_sums_over_all_terms(spark, monkeypatch):
    monkeypatch.setattr(divergence, "ENTRIES_AT_ONCE", 9)
    words = ["Ünder", "the", "THE", "ÉCOLE", "école", "x1y", "a b", "fox", "漢字", "dog"]
    rows = [(lang, source, " ".join(words[(i * k + len(source or "")) % 10] for k in range(i % 9)))
            for i in range(60) for lang, source in [(("en", "de", None)[i % 3], ("a", "b", None, "", "long name")[i * i % 5])]]
    rows += [("en", "a", None), ("en", "b", ""), ("fr", "only", "un deux"), ("fr", "other", None), ("en", "a", "the fox " * 3000), rows[5], rows[5]]
    assert compare(spark, rows, min_docs=3, top_terms=4) == by_hand(rows, 3, 4)


def test_language_without_kept_terms_and_empty_table(spark):
    assert compare(spark, [("en", "a", "one"), ("en", "b", "two")]) == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
    assert compare(spark, []) == set()


def test_very_long_text_is_counted_in_pieces(spark, monkeypatch):
    monkeypatch.setattr("leadmill.llm.terms.PIECE_BYTES", 50)
    monkeypatch.setattr(divergence, "COUNTED_AT_ONCE", 20)
    rows = [("en", s, " ".join(f"{'abcdefgh'[i % 8]}{'xyz'[i % 3]}" for i in range(n))) for s, n in [("a", 5000), ("b", 40), ("c", 700)]]
    assert compare(spark, rows) == by_hand(rows, 3, 200)
