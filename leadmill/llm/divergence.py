"""How far the sources of a language differ in their words, and which words set each apart.

A source gives every term a share of its words. The distance from one source to another
sums over all terms of the language, but most terms occur in few sources. So the sum starts
with what it would be if no term occurred anywhere, adds what each source's own terms change,
and then corrects the terms that two sources have in common.

These corrections come from a frequent-pattern tree. A term's row lists the sources that
have it, with its share in each; equal rows are counted, and sorted rows that begin alike
share a path. Each node with each of its ancestors is a pair of sources, corrected once for
all terms below the node. Sorted ranges of rows are walked by separate tasks; a node cut by
the end of a range or batch counts in parts, which add up. All arithmetic is in integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from leadmill.llm.terms import LETTERS, as_bytes, pieces
from leadmill.session import cut_lineage

# Shares are counted in this many parts of a source's words.
PARTS = 1_000_000_000
# Different terms that a task counts before it hands them on.
COUNTED_AT_ONCE = 200_000
# Entries of term rows that are corrected at once.
ENTRIES_AT_ONCE = 200_000


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each term, from columns lang, source and text.

    Each task sums up what it reads, so a term has several rows.
    """
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])

    def handed_on(groups: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, holders) in groups.items():
            names = pa.array(occurrences, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(names)), pa.repeat(source, len(names)), names, pa.array(occurrences.values(), pa.int64()),
                 pa.array([holders[t] for t in occurrences], pa.int64())], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        fresh = 0
        for batch in batches:
            langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang, source, text in zip(langs, sources, as_bytes(batch.column(2))):
                occurrences, holders = groups.setdefault((lang, source), (Counter(), Counter()))
                before, own = len(occurrences), set()
                for terms in pieces(text, LETTERS):
                    occurrences.update(terms)
                    own.update(terms)
                holders.update(own)
                fresh += len(occurrences) - before
                if fresh > COUNTED_AT_ONCE:
                    yield from handed_on(groups)
                    groups, fresh = {}, 0
        yield from handed_on(groups)

    return docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n long, docs long")


def _share(n: Column, words: Column, terms: Column) -> Column:
    """The smoothed share of a term with ``n`` occurrences among ``words`` of ``terms`` kinds, at least 1."""
    exact = lambda c: c.cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", F.lit(PARTS).cast("decimal(10,0)") * exact(n + 1), exact(words + terms))


def _gap(p, q):
    """How much a share of ``p`` where ``q`` is usual adds to a distance; for columns of numbers and numpy alike."""
    return (p - q) * (p - q) // q


def _gap_column(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _shared_paths(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """Corrections from sorted term rows of (lang, path, times): language, source of p, source of q, value."""
    paths = batch.column(1)
    ends = np.cumsum(np.asarray(paths.value_lengths()))
    starts = np.concatenate([[0], ends[:-1]])
    place, share, absent = (np.asarray(c) for c in paths.flatten().flatten())
    times = np.asarray(batch.column(2))
    langs = np.asarray(batch.column(0).dictionary_encode().indices)
    lengths = ends - starts
    # A node opens at the first row in which its path differs from the row before.
    opens = np.ones(len(times), dtype=bool)
    for depth in range(int(lengths.max(initial=0))):
        long_enough = lengths > depth
        at = np.where(long_enough, starts + depth, 0)
        same = np.zeros(len(times), dtype=bool)
        same[1:] = (long_enough[1:] & long_enough[:-1] & (langs[1:] == langs[:-1])
                    & (place[at[1:]] == place[at[:-1]]) & (share[at[1:]] == share[at[:-1]]))
        opens = long_enough & (opens | ~same)
        # Rows below a node follow each other, so its terms are summed up to the next row that opens or is too short.
        rows = np.flatnonzero(opens)
        edges = np.flatnonzero(opens | ~long_enough)
        terms = np.add.reduceat(times, edges)[np.searchsorted(edges, rows)]
        if depth and len(rows):
            above = (starts[rows][:, None] + np.arange(depth)).ravel()
            node = np.repeat(at[rows], depth)
            m = np.repeat(terms, depth)
            p, q, p0, q0 = share[above], share[node], absent[above], absent[node]
            forth = m * (_gap(p, q) - _gap(p, q0) - _gap(p0, q) + _gap(p0, q0))
            back = m * (_gap(q, p) - _gap(q, p0) - _gap(q0, p) + _gap(q0, p0))
            for lang in np.unique(langs[rows]):
                own = np.repeat(langs[rows] == lang, depth)
                name = batch.column(0)[int(np.flatnonzero(langs == lang)[0])].as_py()
                yield name, place[above][own], place[node][own], forth[own]
                yield name, place[node][own], place[above][own], back[own]


def shared_term_corrections(paths: DataFrame) -> DataFrame:
    """What terms that two sources share change in their distances: lang, p_place, q_place, value, in parts to be summed."""
    schema = pa.schema([("lang", pa.string()), ("p_place", pa.int32()), ("q_place", pa.int32()), ("value", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            longest = int(np.asarray(batch.column(1).value_lengths()).max(initial=1))
            step = max(1, ENTRIES_AT_ONCE // longest)
            for start in range(0, batch.num_rows, step):
                for lang, p, q, value in _shared_paths(batch.slice(start, step)):
                    pairs, which = np.unique(np.stack([p, q]), axis=1, return_inverse=True)
                    sums = np.zeros(pairs.shape[1], dtype=np.int64)
                    np.add.at(sums, which.ravel(), value)
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(sums)), pa.array(pairs[0], pa.int32()), pa.array(pairs[1], pa.int32()),
                                                      pa.array(sums)], schema=schema)

    ordered = paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path").select("lang", "path", "times")
    return ordered.mapInArrow(run, "lang string, p_place int, q_place int, value long")


def compare_sources(docs: DataFrame, min_docs: int = 3, top_terms: int = 200, lang: str = "lang", source: str = "source",
                    text: str = "text") -> DataFrame:
    """Rows of ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of every language.

    Part ``pair`` has the distance to each other source of the language, part ``term`` the
    ``top_terms`` terms that the source uses most beyond the language's usual share. Terms
    found in fewer than ``min_docs`` documents of a language are left out. Null texts,
    languages and sources count as ''. Repeated rows are documents of their own. A source
    without terms is compared too; a language without terms has distances of 0. Other columns
    are not read, and an empty table gives an empty result.
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    docs = docs.select(blank(lang).alias("lang"), blank(source).alias("source"), blank(text).alias("text"))
    # Dealt by term alone, so that a term's sources meet without another exchange.
    counts = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    counts = cut_lineage(
        counts.select("lang", "term", "source", "n", F.sum("docs").over(of_term).alias("docs"), F.sum("n").over(of_term).alias("lang_n"),
                      (F.col("source") == F.min("source").over(of_term)).alias("leads"))
        .where(F.col("docs") >= min_docs).drop("docs"), "source-terms")

    words = counts.groupBy("lang", "source").agg(F.sum("n").alias("words"), F.count_if("leads").alias("terms"))
    of_lang = Window.partitionBy("lang")  # a row for each source
    groups = docs.select("lang", "source").distinct().join(words, ["lang", "source"], "left").fillna(0, ["words", "terms"])
    groups = groups.withColumn("terms", F.sum("terms").over(of_lang)).withColumn("lang_words", F.sum("words").over(of_lang))
    # Small sources come first in a path: their counts vary least, so more terms share it.
    groups = groups.withColumn("place", F.row_number().over(of_lang.orderBy("words", "source")))
    groups = cut_lineage(groups.withColumn("absent", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("words"), F.col("terms")))), "source-sizes")

    entries = counts.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("words"), F.col("terms")))
    path = F.sort_array(F.collect_list(F.struct("place", "share", "absent")))
    paths = entries.groupBy("lang", "term").agg(path.alias("path")).groupBy("lang", "path").agg(F.count("*").alias("times"))

    other = groups.select("lang", F.col("place").alias("q_place"), F.col("absent").alias("q0"), F.col("terms").alias("all_terms"))
    apart = groups.select("lang", F.col("place").alias("p_place"), F.col("absent").alias("p0")).join(other, "lang").where("p_place != q_place")
    nowhere = apart.select("lang", "p_place", "q_place", F.coalesce(F.col("all_terms") * _gap_column(F.col("p0"), F.col("q0")), F.lit(0)).alias("value"))
    # Terms of one source with the same share change its distances alike.
    alike = entries.groupBy("lang", F.col("place").alias("p_place"), F.col("absent").alias("p0"), "share").agg(F.count("*").alias("times"))
    p0, q0, share = F.col("p0"), F.col("q0"), F.col("share")
    change = lambda p, q, there, usual: F.struct(p.alias("p_place"), q.alias("q_place"), (F.col("times") * (there - usual)).alias("value"))
    own = alike.join(other, "lang").where("p_place != q_place").select("lang", F.inline(F.array(
        change(F.col("p_place"), F.col("q_place"), _gap_column(share, q0), _gap_column(p0, q0)),
        change(F.col("q_place"), F.col("p_place"), _gap_column(q0, share), _gap_column(q0, p0)))))

    distances = nowhere.unionByName(own).unionByName(shared_term_corrections(paths)).groupBy("lang", "p_place", "q_place").agg(
        F.sum(F.col("value").cast("decimal(20,0)")).cast("long").alias("value"))
    name = lambda place, alias: groups.select("lang", F.col("place").alias(place), F.col("source").alias(alias))
    pairs = distances.join(name("p_place", "source"), ["lang", "p_place"]).join(name("q_place", "item"), ["lang", "q_place"])

    usual = _share(F.col("lang_n"), F.col("lang_words"), F.col("terms"))
    telling = entries.withColumn("usual", usual).where("share > usual").select(
        "lang", "source", F.col("term").alias("item"), _gap_column(F.col("share"), F.col("usual")).alias("value"))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", ranked).select(columns)
            .unionByName(telling.withColumn("rank", ranked).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")).select(columns)))
