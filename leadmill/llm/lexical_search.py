"""The documents that match a set of queries best by their words, ranked exactly.

Documents are read once to find the terms of the queries in them, and the postings are
stored. Each task then searches its own documents: for every query it reads the postings of
each term from the highest impact down, by the rules of "no random access" search. What was
read gives a document's lowest possible score, what may follow gives its highest. Reading
ends when no open score could still change who is among the best, or with which score. The
best of all tasks are then ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from leadmill.llm.terms import LETTERS_AND_DIGITS, as_bytes, pieces
from leadmill.session import cut_lineage

# Terms of queries that are searched for at once. More queries are dealt to several such blocks.
TERMS_AT_ONCE = 200_000
# Postings read of each term at first; every further step reads twice as many.
FIRST_READ = 64
# What is still unread is marked for so many pairs of a query's terms and documents at once.
MARKS_AT_ONCE = 50_000_000
# Length of a document against the average: a term counts for less in long ones.
LENGTH_PERCENT = 50


def query_terms(queries: DataFrame) -> DataFrame:
    """The different terms of each query, from columns item_id and text: rows of item_id and terms.

    Rows with the same id are one query.
    """
    letters = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = F.regexp_extract_all(letters, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0))
    return queries.select("item_id", F.explode(found).alias("term")).groupBy("item_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))


def postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """For each document its number of terms, and the numbers and counts of those in ``numbers``."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in as_bytes(batch.column(1)):
                n, found = 0, Counter()
                for words in pieces(text, LETTERS_AND_DIGITS):
                    n += len(words)
                    found.update(filter(numbers.__contains__, words))
                sizes.append(n)
                terms.append([numbers[t] for t in found])
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, schema.field(2).type),
                                              pa.array(counts, schema.field(3).type)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>")


@dataclass
class Lists:
    """Postings sorted by term and then by falling impact; those of term ``t`` start at ``first[t]``."""

    docs: np.ndarray
    impacts: np.ndarray
    first: np.ndarray


def impact_lists(batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int) -> Lists:
    """Lists of the documents of one batch. ``n_docs`` and ``n_terms`` are of the whole collection."""
    lengths = np.asarray(batch.column(2).value_lengths())
    size = np.asarray(batch.column(1))
    # In Python's integers, as the product may exceed 64 bits in a very large collection.
    norm = np.array([100 - LENGTH_PERCENT + LENGTH_PERCENT * n * n_docs // n_terms for n in size.tolist()], dtype=np.int64) if n_terms else size
    docs = np.repeat(np.arange(batch.num_rows), lengths)
    terms = np.asarray(batch.column(2).flatten()).astype(np.int64)
    counts = np.asarray(batch.column(3).flatten())
    impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * norm[docs]))
    order = np.lexsort((-impacts, terms))
    order = order[impacts[order] > 0]
    return Lists(docs[order], impacts[order], np.searchsorted(terms[order], np.arange(len(weights) + 1)))


def best_of_lists(lists: Lists, terms: list[int], n_docs: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``k`` best with a score of ``least`` or more, and their exact scores."""
    own = np.asarray(terms, dtype=np.int64)
    at, ends = lists.first[own], lists.first[own + 1]
    lowest = np.zeros(n_docs, dtype=np.int64)
    unread = np.ones((len(terms), n_docs), dtype=bool)
    step = FIRST_READ
    while True:
        stops = np.minimum(at + step, ends)
        for i, (start, stop) in enumerate(zip(at, stops)):
            found = lists.docs[start:stop]
            lowest[found] += lists.impacts[start:stop]
            unread[i, found] = False
        at, step = stops, step * 2
        # No later posting of a list counts for more than the last one that was read.
        open_ = np.flatnonzero(at < ends)
        highest = lowest.copy()
        for i in open_:
            highest += unread[i] * lists.impacts[at[i] - 1]
        bar = max(least, int(np.partition(lowest, n_docs - k)[n_docs - k])) if n_docs > k else least
        if not ((highest > lowest) & (highest >= bar)).any():
            chosen = np.flatnonzero(lowest >= bar)
            return chosen, lowest[chosen]


def _search(shards: DataFrame, queries: list[tuple], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of each query in each task: place of the query in ``queries``, doc_id, score."""
    shared = shards.sparkSession.sparkContext.broadcast(([terms for _, terms in queries], weights))
    schema = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights = shared.value
        best: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}  # null id, id, score
        rows_at_once = max(1, MARKS_AT_ONCE // max(1, *map(len, wanted), 1))
        for batch in (b.slice(start, rows_at_once) for b in batches for start in range(0, b.num_rows, rows_at_once)):
            lists = impact_lists(batch, weights, n_docs, n_terms)
            missing = np.asarray(batch.column(0).is_null())
            ids = np.asarray(batch.column(0).fill_null(0))
            for query, terms in enumerate(wanted):
                held = best.get(query)
                least = int(held[2][-1]) if held and len(held[2]) == k else 1
                found, scores = best_of_lists(lists, terms, batch.num_rows, k, least)
                if len(found):
                    rows = (missing[found], ids[found], scores)
                    rows = tuple(map(np.concatenate, zip(held, rows))) if held else rows
                    order = np.lexsort((rows[1], rows[0], -rows[2]))[:k]
                    best[query] = tuple(c[order] for c in rows)
        for query, (missing, ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query, dtype=np.int32)), pa.array(ids, mask=missing), pa.array(scores)], schema=schema)

    return shards.mapInArrow(run, "query int, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 50, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
           query_text: str = "text") -> DataFrame:
    """The ``k`` best documents of each query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Only documents with a score above 0 are returned; equal scores are ranked by id, null ids
    last. Null texts have no terms. Repeated documents are ranked each; rows of ``queries``
    with the same id (or none) are one query. Other columns are not read. No documents or no
    queries give an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    asked = query_terms(queries.select(F.col(item_id).alias("item_id"), F.col(query_text).alias("text")))
    asked = cut_lineage(asked, "query-terms")
    blocks = 1 + (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_AT_ONCE
    results = []
    for block in range(blocks):
        # A block has a bounded number of terms, so its queries can go to every task.
        rows = [(r.item_id, r.terms) for r in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator()]
        vocabulary = sorted({t for _, terms in rows for t in terms})
        numbers = {t.encode(): i for i, t in enumerate(vocabulary)}
        shards = cut_lineage(postings(docs, numbers), "postings")
        n_docs, n_terms = shards.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        holders = dict(shards.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator())
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(vocabulary))], dtype=np.int64)
        queries_ = [(item, [numbers[t.encode()] for t in terms if numbers[t.encode()] in holders]) for item, terms in rows]
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(queries_)], f"query int, item_id {dict(asked.dtypes)['item_id']}")
        results.append(_search(shards, queries_, weights, n_docs, n_terms, k).join(F.broadcast(names), "query"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    place = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
