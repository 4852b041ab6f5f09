"""Leads whose contexts share most of their words, found without comparing every pair.

Two sets of words can only be alike if they share one of their rarest words, so each set is
looked up under a few of these (its prefix), within its category and city. The sets that
meet under a word are packed into blocks. Two blocks are compared by one matrix product over
short bitmaps of the words, which passes over nearly all pairs that are not alike; what is
left is compared in full, so the pairs found are exact and complete. Leads with the same
words count as one set, however many there are.
"""

from __future__ import annotations

import functools
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from leadmill.operators.dedup import with_dup_key
from leadmill.operators.ordering import with_position
from leadmill.session import cut_lineage, ship_package

GROUP = ["_kcat", "_kcity"]
LIKENESS = 0.7
WORD_CHARACTER = r"[\p{L}\p{Nd}]"
NO_WORD = r"[^\p{L}\p{Nd}]+"
# Sets of one word that are packed together, and rows of a block that are compared at once.
BLOCK = 2048
TILE = 1024
# Fewest bits of a bitmap; blocks with long texts have four for each word of the longest.
BITS = 128
# Pairs whose words are counted at once.
CHECKED = 50_000


def word_set(text: Column | str) -> Column:
    """The different lower-cased runs of Unicode letters and digits in a text, sorted."""
    return F.sort_array(F.array_remove(F.array_distinct(F.transform(F.split(text, NO_WORD), F.lower)), ""))


def with_word_set(leads: DataFrame) -> DataFrame:
    """Leads that have words, with their duplicate key, their words and ``_set``, which is equal for equal words of one market."""
    # Not a condition on the words, for which Spark would read them twice.
    keyed = with_dup_key(leads.where(F.col("context").rlike(WORD_CHARACTER))).withColumn("_words", word_set("context"))
    return keyed.withColumn("_set", F.sha1(F.concat_ws("\n", F.to_json(F.struct(*GROUP)), F.array_join("_words", " "))))


def _distinct_sets(rows: DataFrame, name: str) -> DataFrame:
    """The different sets of words among leads, each with a number, ``_no``."""
    return cut_lineage(rows.groupBy(*GROUP, "_set").agg(F.first("_words").alias("_words")).withColumn("_no", F.monotonically_increasing_id()), name)


def _numbered_words(sets: DataFrame, rarity: DataFrame) -> DataFrame:
    """Each set with the numbers of its words, the rarest first."""
    words = sets.select(*GROUP, "_no", F.explode("_words").alias("_word")).join(rarity, [*GROUP, "_word"])
    return cut_lineage(words.groupBy("_no").agg(F.array_sort(F.collect_list("_number")).alias("_words")), "numbered-words")


def _prefixes(sets: DataFrame, likeness: float) -> DataFrame:
    """A row for each word under which a set is looked up."""
    n = F.size("_words")
    # A hair less, since 0.7 times a number may come out just above a whole one.
    return sets.withColumn("_number", F.explode(F.slice("_words", F.lit(1), (n - F.ceil(n * likeness - 1e-9) + 1).cast("int"))))


def _blocks(prefixes: DataFrame, sizes: DataFrame, size: str, side: str) -> DataFrame:
    """The sets under each word, packed into rows of about ``BLOCK`` sets."""
    block = F.pmod(F.xxhash64("_no"), F.ceil(F.col(size) / BLOCK))
    return prefixes.join(sizes.select("_number", size), "_number").groupBy("_number", block.alias(f"{side}_block")).agg(
        F.collect_list(F.struct("_no", "_words")).alias(side))


class _Block:
    """Sets of one block: their ids, and the numbers of their words one set after the other."""

    def __init__(self, packed: pa.ListScalar):
        ids, words = packed.values.flatten()
        self.ids, self.words = ids.to_numpy(), words.flatten().to_numpy()
        self.sizes = np.asarray(words.value_lengths(), dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.rows = np.repeat(np.arange(len(self.ids)), self.sizes)

    def bitmaps(self, bits: int, likeness: float, first: bool) -> np.ndarray:
        """A row for each set. The product of two rows is below 0 only if the sets are not alike.

        Alike sets differ in at most (1 - likeness) / (1 + likeness) of the words of both, and their
        bitmaps in no more bits than that. The last two columns bring in this bound.
        """
        out = np.zeros((len(self.ids), bits + 2), dtype=np.float32)
        out[self.rows, self.words % bits] = 1
        bound = (self.sizes * ((1 - likeness) / (1 + likeness)) - out.sum(axis=1)) / 2
        out[:, bits:] = np.stack([bound, np.ones_like(bound)][::1 if first else -1], axis=1)
        return out


def _alike(left: _Block, right: _Block, number: int, likeness: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places and similarity of the pairs of two blocks that are alike and have ``number`` as the rarest word of both."""
    bits = max(BITS, 4 * int(max(left.sizes.max(), right.sizes.max())))
    a, b = left.bitmaps(bits, likeness, True), right.bitmaps(bits, likeness, False).T
    vocabulary, ranks = np.unique(right.words, return_inverse=True)
    # Ascending, since the words of a set are.
    held = right.rows * len(vocabulary) + ranks
    for top in range(0, a.shape[0], TILE):
        for start in range(0, b.shape[1], TILE):
            found = np.flatnonzero(a[top:top + TILE] @ b[:, start:start + TILE] > -0.01)
            width = min(TILE, b.shape[1] - start)
            for part in range(0, len(found), CHECKED):
                i, j = np.divmod(found[part:part + CHECKED], width)
                i, j = i + top, j + start
                n = left.sizes[i]
                pair = np.repeat(np.arange(len(i)), n)
                word = left.words[np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n) + left.starts[i][pair]]
                rank = np.minimum(np.searchsorted(vocabulary, word), len(vocabulary) - 1)
                sought = j[pair] * len(vocabulary) + rank
                at = np.minimum(np.searchsorted(held, sought), len(held) - 1)
                both = (vocabulary[rank] == word) & (held[at] == sought)
                shared = np.bincount(pair[both], minlength=len(i))
                earlier = np.bincount(pair[both & (word < number)], minlength=len(i))
                similarity = shared / (n + right.sizes[j] - shared)
                good = (similarity >= likeness) & (earlier == 0)
                yield i[good], j[good], similarity[good]


def _compare(likeness: float, nearest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, one_block, *packed in zip(*map(batch.column, ("_number", "one_block", "left", "right"))):
                left, right = map(_Block, packed)
                best = np.zeros(len(left.ids))
                for i, j, similarity in _alike(left, right, number.as_py(), likeness):
                    kept = similarity < 1  # else the sets are equal
                    if one_block.as_py():  # where each pair meets twice
                        kept &= left.ids[i] < right.ids[j]
                    if nearest:
                        np.maximum.at(best, i[kept], similarity[kept])
                        kept &= similarity == best[i]
                    if kept.any():
                        yield pa.RecordBatch.from_arrays([pa.array(left.ids[i[kept]]), pa.array(right.ids[j[kept]]), pa.array(similarity[kept])],
                                                         names=["left_no", "right_no", "similarity"])
    return run


def _meetings(left: DataFrame, right: DataFrame | None, likeness: float) -> DataFrame:
    """A row for every two blocks whose sets meet under a word; ``one_block`` marks a block that meets itself."""
    sides = [df.select(*GROUP, "_no", "_words") for df in ([left] if right is None else [left, right])]
    used = functools.reduce(DataFrame.unionByName, sides).select(*GROUP, F.explode("_words").alias("_word")).groupBy(*GROUP, "_word").agg(
        F.count("*").alias("_uses"))
    rarity = with_position(used, [F.col(c) for c in ("_uses", *GROUP, "_word")], "_number").drop("_uses")
    prefixes = [_prefixes(_numbered_words(df, rarity), likeness) for df in sides]
    sizes = [df.groupBy("_number").agg(F.count("*").alias(f"_size{i}")) for i, df in enumerate(prefixes)]
    # A word that leads no two sets together needs no comparison.
    met = cut_lineage(sizes[0].where("_size0 > 1") if right is None else sizes[0].join(sizes[1], "_number"), "shared-words")
    blocks = _blocks(prefixes[0], met, "_size0", "left")
    if right is None:
        others = blocks.select("_number", F.col("left_block").alias("right_block"), F.col("left").alias("right"))
        cells = blocks.join(others, "_number").where("left_block <= right_block").withColumn("one_block", F.col("left_block") == F.col("right_block"))
    else:
        cells = blocks.join(_blocks(prefixes[1], met, "_size1", "right"), "_number").withColumn("one_block", F.lit(False))
    return cells.select("_number", "one_block", "left", "right")


def similar_sets(left: DataFrame, right: DataFrame | None = None, likeness: float = LIKENESS, nearest: bool = False) -> DataFrame:
    """Pairs of different sets that share at least ``likeness`` of all their words: left_no, right_no, similarity.

    Both sides have a row for each set with its market, its words and a number, ``_no``. Without
    ``right``, the sets of ``left`` are compared with each other, and each pair is found once. With
    ``nearest``, pairs may be missing if the left set has a more similar partner.
    """
    ship_package(left.sparkSession)
    return _meetings(left, right, likeness).mapInArrow(_compare(likeness, nearest), "left_no bigint, right_no bigint, similarity double")


def near_matches(incoming: DataFrame, stored: DataFrame, order: str, likeness: float = LIKENESS) -> DataFrame:
    """For each incoming lead with a near match among the stored ones: ``order``, the most similar lead_id, similarity.

    A near match has the same category and city, similar words and another duplicate key.
    """
    incoming = cut_lineage(with_word_set(incoming).select(order, *GROUP, "_kctx", "_kbudget", "_words", "_set"), "incoming-words")
    key = F.struct("_kctx", "_kbudget")
    sets = cut_lineage(with_word_set(stored).groupBy(*GROUP, "_set").agg(
        F.first("_words").alias("_words"), F.min(F.struct(key.alias("key"), "id")).alias("low"), F.max(F.struct(key.alias("key"), "id")).alias("high"))
        .withColumn("_no", F.monotonically_increasing_id()), "stored-words")
    # Only leads with the same words can have the same key. Of two different keys, one is not the incoming lead's.
    same = incoming.join(sets.select("_set", "low", "high"), "_set").withColumn(
        "lead_id", F.when(F.col("low.key") != key, F.col("low.id")).when(F.col("high.key") != key, F.col("high.id")))
    same = same.where("lead_id IS NOT NULL").select(order, "lead_id", F.lit(1.0).alias("similarity"))
    asked = incoming.join(same, order, "left_anti")
    asked_sets = _distinct_sets(asked, "asked-words")
    pairs = similar_sets(asked_sets, sets, likeness, nearest=True)
    best = pairs.join(sets.select(F.col("_no").alias("right_no"), F.col("low.id").alias("lead_id")), "right_no").groupBy(F.col("left_no").alias("_no")).agg(
        F.max(F.struct("similarity", "lead_id")).alias("best"))
    others = asked.join(best.join(asked_sets.select("_no", "_set"), "_no"), "_set").select(order, "best.lead_id", "best.similarity")
    return same.unionByName(others)


def similar_pairs(leads: DataFrame, likeness: float = LIKENESS) -> DataFrame:
    """Every pair of leads of one category and city with similar words and different duplicate keys: lead_id, other_id, similarity.

    Only such pairs are made: copies of a lead meet each other's near matches, but not one another.
    """
    rows = cut_lineage(with_word_set(leads).select("id", *GROUP, "_kctx", "_kbudget", "_words", "_set"), "lead-words")
    sets = _distinct_sets(rows, "word-sets")
    numbered = rows.join(sets.select("_set", "_no"), "_set")
    members = lambda side: numbered.select(F.col("_no").alias(f"{side}_no"), F.col("id").alias(f"{side}_id"))
    # Stored, since rows that are put in order later are read twice, and the comparison is the longest step.
    alike = cut_lineage(similar_sets(sets, likeness=likeness), "similar-sets")
    apart = alike.join(members("left"), "left_no").join(members("right"), "right_no")
    keys = lambda side: rows.select("_set", F.struct("_kctx", "_kbudget").alias(side)).distinct()
    copies = lambda side: rows.select("_set", F.struct("_kctx", "_kbudget").alias(side), F.col("id").alias(f"{side}_id"))
    same = keys("left").join(keys("right"), "_set").where("left < right").join(copies("left"), ["_set", "left"]).join(copies("right"), ["_set", "right"])
    pairs = apart.select("left_id", "right_id", "similarity").unionByName(same.select("left_id", "right_id", F.lit(1.0).alias("similarity")))
    return pairs.select(F.least("left_id", "right_id").alias("lead_id"), F.greatest("left_id", "right_id").alias("other_id"), "similarity")
