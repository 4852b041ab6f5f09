"""Repeated windows against a dictionary of all windows seen so far."""

import random

from leadmill.llm import repeated_passages


def expected(rows):
    """Counts and kept words of each document, the smallest id first."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        result[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return result


def test_matches_all_windows(spark):
    rng = random.Random(2)
    # Made-up text: few different words, so short phrases recur by chance; some passages are planted.
    new = lambda n: [rng.choice(["the", "of", "é", "\xa0x", "a|b", "ab", "z" * 30, str(rng.randrange(300))]) for _ in range(n)]
    passages = [new(n) for n in (20, 21, 35, 60, 300)]
    rows = [(0, None), (1, ""), (2, "x " * 19), (3, "x " * 20), (4, "x\n" * 21), (5, "y " * 90)]
    for i in range(6, 80):
        parts = [new(rng.randrange(0, 50)) for _ in range(4)]
        parts.insert(rng.randrange(5), rng.choice(passages))
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)))
    rows += [(i, rows[20][1]) for i in range(80, 140)] + [(-5, rows[21][1])]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, start int")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_passages.drop_repeats(docs).collect()}
    assert found == expected(rows)


def test_null_and_repeated_ids_and_empty_table(spark):
    text = " ".join(map(str, range(25)))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (1, "short")], "doc_id long, text string")
    found = sorted((r.doc_id is None, r.n_words, r.n_removed) for r in repeated_passages.drop_repeats(docs).collect())
    assert found == [(False, 1, 0), (False, 25, 0), (False, 25, 0), (True, 25, 25)]
    assert repeated_passages.drop_repeats(docs.limit(0)).collect() == []
