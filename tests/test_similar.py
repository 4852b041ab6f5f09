"""Leads in similar words, against a comparison of every pair."""

import random
import re

from leadmill.operators import similar
from leadmill.plans.similar_jobs import reworded_duplicates_review

SCHEMA = "id long, category string, city string, context string, budget long"


def likeness(a, b):
    words = [{w.lower() for w in re.findall(r"[^\W_]+", r[3])} for r in (a, b)]
    return len(words[0] & words[1]) / max(1, len(words[0] | words[1]))


def alike(a, b):
    lower = lambda r: (r[1].lower(), r[2].lower(), r[3].lower(), r[4])
    return lower(a)[:2] == lower(b)[:2] and lower(a) != lower(b) and likeness(a, b) >= 0.7


def leads(n, seed, first_id):
    draw = random.Random(seed)
    words = ["Need", "need", "a", "quote", "für", "Büro", "café", "in", "Toronto", "42", "kitchen", "漢字", "soon", "today"]
    rows = []
    for i in range(n):
        context = draw.choice([" ", ", "]).join(draw.choices(words, k=draw.choice([0, 1, 3, 8, 12]))) + draw.choice(["", "!", " ..."])
        rows.append((first_id + i, draw.choice(["Cleaning", "cleaning", "Guard"]), draw.choice(["Toronto", "TORONTO", "York "]), context, draw.choice([0, 500])))
    # Made-up copies: one text that a third of all rows share, in two budgets.
    return rows + [(first_id + n + i, "Cleaning", "Toronto", "Need a quote for the café today", i % 2 * 100) for i in range(n // 2)]


def test_every_pair_is_found(spark):
    rows = leads(160, 1, 1)
    found = similar.similar_pairs(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = {(a[0], b[0], likeness(a, b)) for i, a in enumerate(rows) for b in rows[i + 1:] if alike(a, b)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_pairs_are_found_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 16)
    monkeypatch.setattr(similar, "TILE", 5)
    monkeypatch.setattr(similar, "CHECKED", 7)
    test_every_pair_is_found(spark)
    test_every_incoming_lead_with_a_near_match_gets_one(spark)


def test_frequent_words_make_no_row_for_every_pair(spark):
    # Made-up leads in few, frequent words: each meets hundreds of others under a word.
    draw = random.Random(4)
    rows = [(i, "Cleaning", "Toronto", " ".join(draw.sample([f"w{n}" for n in range(30)], 12)), 0) for i in range(1500)]
    sets = similar._distinct_sets(similar.with_word_set(spark.createDataFrame(rows, SCHEMA)), "sets")
    assert similar._meetings(sets, None, 0.7).count() <= 30


def test_texts_are_compared_once_for_the_review(spark, tmp_path, monkeypatch):
    compared, compare = spark.sparkContext.accumulator(0), similar._compare

    def counted(*args):
        def run(batches):
            def seen():
                for batch in batches:
                    compared.add(batch.num_rows)
                    yield batch
            return compare(*args)(seen())
        return run

    leads_table = spark.createDataFrame(leads(60, 5, 1), SCHEMA)
    leads_table.write.parquet(str(tmp_path / "leads.parquet"))
    sets = similar._distinct_sets(similar.with_word_set(leads_table), "sets")
    blocks = similar._meetings(sets, None, 0.7).count()
    monkeypatch.setattr(similar, "_compare", counted)
    assert reworded_duplicates_review(spark, str(tmp_path)).count() > 0
    assert compared.value == blocks


def test_every_incoming_lead_with_a_near_match_gets_one(spark):
    stored, incoming = leads(80, 2, 1), leads(120, 3, 1000)
    found = similar.near_matches(spark.createDataFrame(incoming, SCHEMA).withColumnRenamed("id", "seq"), spark.createDataFrame(stored, SCHEMA), "seq").collect()
    by_id = {r[0]: r for r in stored + incoming}
    assert {r.seq for r in found} == {a[0] for a in incoming if any(alike(a, b) for b in stored)} and len(found) == len({r.seq for r in found})
    assert all(alike(by_id[r.seq], by_id[r.lead_id]) and r.similarity == likeness(by_id[r.seq], by_id[r.lead_id]) for r in found)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert similar.similar_pairs(empty).collect() == []
    assert similar.near_matches(empty.withColumnRenamed("id", "seq"), empty, "seq").collect() == []
