"""Near duplicates by weighted MinHash over counted five-word phrases.

How often a phrase occurs in a document is its weight. For every phrase a Poisson process
over the weight axis throws points at the slots of a signature, and each slot keeps the
earliest one below the phrase's weight; two documents then agree in a slot with the
probability of their weighted Jaccard similarity. The axis is split in blocks of one, one,
two, four, ... units that halve when a point falls, so large weights cost little more
than small ones, and a document stops once no later point can matter.

Bands of slots propose candidates. In each bucket all members are compared with the one
that shares most buckets with others, and then only those outside its largest class with
the rest, so large groups don't grow into pairs. All links are confirmed on the phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from leadmill.llm import words
from leadmill.llm.components import components
from leadmill.llm.exact_dedup import normalised
from leadmill.llm.lineage import stored
from leadmill.session import cut_lineage

PHRASE = 5
SIMILARITY = 0.8
# Pairs at the similarity above miss all bands once in 3000 times.
BANDS, ROWS = 20, 5
# Texts on each side of a comparison of all with all.
CELL_ROWS = 1000
# Text compared at once by a task.
COMPARED_BYTES = 4 << 20


def phrases(texts: pa.Array, k: int = PHRASE) -> tuple[np.ndarray, np.ndarray]:
    """Row number and hash of every run of ``k`` words; a shorter text is one phrase of all its words."""
    rows, hashes = [], []
    for part in words.slices(texts):
        own = part.hashes()
        first, counts = part.first[:-1], part.counts
        starts = np.arange(len(own))
        of = part.row_of_word()
        full = starts + k <= part.first[1:][of]
        runs = words.runs_of(own, k)
        rows.append(of[full] + part.first_row)
        hashes.append(runs[starts[full]])
        for n in range(1, k):
            short = np.flatnonzero(counts == n)
            rows.append(short + part.first_row)
            hashes.append(words.runs_of(own, n)[first[short]] + np.uint64(n))
    return np.concatenate(rows) if rows else np.zeros(0, np.int64), np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)


def counted(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct phrases of each row: a key of row and phrase, row, phrase and how often it occurs."""
    keys, at, n = np.unique(hashes + words.mix(rows.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
    return keys, rows[at], hashes[at], n


def signatures(rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n: int, slots: int) -> np.ndarray:
    """Weighted MinHash signatures of ``n`` rows; those without phrases stay 0."""
    times, winners = np.full(n * slots, np.inf), np.zeros(n * slots, dtype=np.uint64)
    blocks = [(0, 1)]
    while blocks[-1][0] + blocks[-1][1] < weights.max(initial=0):
        top = sum(blocks[-1])
        blocks.append((top, top))
    inside = [np.flatnonzero(weights > low) for low, _ in blocks]
    of = np.concatenate(inside)
    low = np.repeat([b[0] for b in blocks], [len(i) for i in inside])
    width = np.repeat([b[1] for b in blocks], [len(i) for i in inside])
    seed = words.mix(hashes[of] + low.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    row, weight, time = rows[of], weights[of], np.zeros(len(of))
    latest = np.full(n, np.inf)
    while len(row):
        seed = words.mix(seed + np.uint64(0x632BE59BD9B4E019))
        time = time - np.log1p(-(seed >> np.uint64(11)).astype(np.float64) / (1 << 53)) / width
        alive = time < latest[row]
        row, weight, low, width, seed, time = (x[alive] for x in (row, weight, low, width, seed, time))
        draw = words.mix(seed ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        slot = row * slots + ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(slots)).astype(np.int64)
        cell = low + ((draw >> np.uint64(32)).astype(np.int64) & (width - 1))
        hit = np.flatnonzero(cell < weight)
        np.minimum.at(times, slot[hit], time[hit])
        won = hit[times[slot[hit]] == time[hit]]
        winners[slot[won]] = seed[won]
        touched = np.unique(row[won])
        latest[touched] = times.reshape(n, slots)[touched].max(axis=1)
        wide = np.flatnonzero(width > 1)
        if len(wide):  # both halves go on from this time, each by itself
            width = width.copy()
            width[wide] //= 2
            upper = wide[low[wide] + width[wide] < weight[wide]]
            row, weight, width, time = (np.concatenate([x, x[upper]]) for x in (row, weight, width, time))
            seed = np.concatenate([seed, ~seed[upper]])
            low = np.concatenate([low, low[upper] + width[upper]])
    return winners.reshape(n, slots)


def _band_keys(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """A list of ``BANDS`` keys for each text, null for texts without words, and the number of phrases."""
    _, row, phrase, weight = counted(*phrases(texts))
    signed = signatures(row, phrase, weight, len(texts), BANDS * ROWS).reshape(len(texts), BANDS, ROWS)
    keys = words.mix((signed * words.powers(0xD6E8FEB86659FD93, ROWS + 1)[1:]).sum(axis=2, dtype=np.uint64)
                     + np.arange(BANDS, dtype=np.uint64))
    empty = np.ones(len(texts), dtype=bool)
    empty[row] = False
    return pa.FixedSizeListArray.from_arrays(pa.array(words.signed(keys.reshape(-1))), BANDS).take(
        pa.array(np.arange(len(texts)), mask=empty)).cast(pa.list_(pa.int64())), pa.array(np.bincount(row, weight, len(texts)).astype(np.int64))


def _in_parts(batches: Iterator[pa.RecordBatch], sizes: int) -> Iterator[pa.RecordBatch]:
    """Slices of batches with about ``COMPARED_BYTES`` of text in the first ``sizes`` columns."""
    for batch in batches:
        ends = np.cumsum(sum(np.diff(np.frombuffer(c.cast(pa.large_string()).buffers()[1], np.int64, len(c) + 1, 8 * c.cast(pa.large_string()).offset))
                             for c in batch.columns[:sizes])) if batch.num_rows else []
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + COMPARED_BYTES, side="right")))
            yield batch.slice(at, to - at)
            at = to


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _in_parts(batches, 1):
        yield pa.RecordBatch.from_arrays([*part.columns[1:], *_band_keys(part.column(0))], ["doc_id", "version", "node", "bands", "phrases"])


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the phrases of each pair of texts, exactly."""
    a, row, _, n = counted(*phrases(left))
    b, other, _, m = counted(*phrases(right))
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    size = len(left)
    both = np.bincount(row[i], np.minimum(n[i], m[j]), size)
    return both / np.maximum(1, np.bincount(row, n, size) + np.bincount(other, m, size) - both)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _in_parts(batches, 2):
        alike = pa.array(similarities(part.column(0), part.column(1)) >= SIMILARITY)
        yield pa.RecordBatch.from_arrays([part.column(2), part.column(3)], ["a", "b"]).filter(alike)


def text_node(text: Column) -> Column:
    """16 bytes that stand for the words of a text."""
    return F.unhex(F.substring(F.sha2(F.trim(normalised(text)), 256), 1, 32))


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose texts are similar."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("_left"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("_right"))
    both = pairs.join(left, "a").join(right, "b").select("_left", "_right", "a", "b")
    return both.mapInArrow(_confirm, "a binary, b binary").distinct()


def _cross_links(askers: pa.Table, members: pa.Table) -> pa.RecordBatch:
    """Links of askers to similar members of other classes, one for each class."""
    _, row, phrase, count = counted(*phrases(members["text"].combine_chunks()))
    total = np.bincount(row, count, len(members))
    _, own_row, own_phrase, own_count = counted(*phrases(askers["text"].combine_chunks()))
    order = np.lexsort((own_phrase, own_row))
    own_phrase, own_count = own_phrase[order], own_count[order]
    edges = np.searchsorted(own_row[order], np.arange(len(askers) + 1))
    classes, names, asking = members["component"].to_pylist(), members["node"].to_pylist(), askers["node"].to_pylist()
    a, b = [], []
    for i, own_class in enumerate(askers["component"].to_pylist()):
        low, high = edges[i], edges[i + 1]
        at = np.minimum(np.searchsorted(own_phrase[low:high], phrase), high - low - 1) + low
        same = own_phrase[at] == phrase
        both = np.bincount(row[same], np.minimum(own_count[at[same]], count[same]), len(members))
        near = np.flatnonzero(both >= SIMILARITY * (total + own_count[low:high].sum() - both))
        for node in {classes[j]: names[j] for j in near if classes[j] != own_class}.values():
            a.append(asking[i])
            b.append(node)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])


def _by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the askers of each cell with its members; both are bounded by ``CELL_ROWS`` on average."""
    cell, askers, members = None, [], []
    for batch in batches:
        keys = list(zip(*(batch[c].to_pylist() for c in ("bucket", "i", "j", "asks"))))
        edges = [k for k in range(1, len(keys)) if keys[k] != keys[k - 1]]
        for low, high in zip([0, *edges], [*edges, len(keys)]):
            if low == high:
                continue
            if keys[low][:3] != cell:
                if askers and members:
                    yield _cross_links(pa.Table.from_batches(askers), pa.Table.from_batches(members))
                cell, askers, members = keys[low][:3], [], []
            (askers if keys[low][3] else members).append(batch.slice(low, high - low))
    if askers and members:
        yield _cross_links(pa.Table.from_batches(askers), pa.Table.from_batches(members))


def _left_over(waiting: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between different classes within a bucket.

    Each such pair has a member outside the bucket's largest class. These few ask all
    members, in cells of a grid, so neither pairs nor whole buckets are ever put together.
    """
    classes = waiting.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    cells = lambda n: F.ceil(n / CELL_ROWS).cast("int")
    mixed = classes.groupBy("bucket").agg(F.count("*").alias("classes"), F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("top")).where(
        "classes > 1").select("bucket", F.col("top.component").alias("largest"), cells(F.col("all")).alias("js"), cells(F.col("all") - F.col("top.n")).alias("is"))
    rows = stored(waiting.join(mixed, "bucket"))
    part = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asking = rows.where("component != largest").select("bucket", "node", "component", part("is").alias("i"), every("js").alias("j"), F.lit(True).alias("asks"))
    asked = rows.select("bucket", "node", "component", every("is").alias("i"), part("js").alias("j"), F.lit(False).alias("asks"))
    tasks = int(waiting.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = asking.union(asked).join(texts, "node").repartition(tasks, "bucket", "i", "j").sortWithinPartitions("bucket", "i", "j", "asks")
    return dealt.mapInArrow(_by_cell, "a binary, b binary").distinct()


def near_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``class_id`` (smallest id of its class), ``class_size``, ``kept``.

    Texts belong to one class if their five-word phrases, counted, overlap by
    ``SIMILARITY`` or more, or if a chain of such texts connects them. Texts of the same
    words are always one class, also those without any (null, empty, white space); texts
    of one to four words have no other copies. The smallest id of a class is kept, every
    row of it if it is repeated. Null ids come last: a class of nothing else has a null
    ``class_id`` and keeps all its rows. An empty table gives an empty result.
    """
    return _classes_of_texts(docs, doc_id, text).drop("words")


def _classes_of_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``near_classes`` with ``words``, the ``text_node`` of each row: an id alone may stand for several texts."""
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(doc_id).alias("doc_id")).withColumn(
        "version", F.xxhash64("text"))
    sketches = cut_lineage(rows.withColumn("node", text_node(F.col("text"))).mapInArrow(
        _sketch, f"doc_id {kind}, version long, node binary, bands array<long>, phrases long"), "sketches")
    members = sketches.select("doc_id", "node")
    different = sketches.groupBy("node").agg(F.first("bands").alias("bands"), F.first("phrases").alias("phrases"), F.min(F.struct("doc_id", "version")).alias("row"))
    banded = stored(different.select("node", "phrases", "row", F.explode("bands").alias("bucket")))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    banded = stored(banded.join(shared, "bucket"))
    ranks = banded.groupBy("node").agg(F.sum("n").alias("rank"), F.first("row").alias("row"))
    waiting = stored(banded.drop("row").join(ranks, "node").select("bucket", "node", "phrases", "rank"))

    # Only texts that share a bucket are compared. Rows that repeat an id may hold other texts.
    wanted = ranks.select("node", F.col("row.doc_id").alias("_id"), "row.version")
    texts = rows.join(wanted, (F.col("doc_id").eqNullSafe(F.col("_id"))) & (rows["version"] == wanted["version"]))
    texts = cut_lineage(texts.select("node", "text"), "compared-texts")
    # One member of each bucket, that which shares most with others, is compared with all of it.
    hubs = waiting.groupBy("bucket").agg(F.max(F.struct("rank", "node", "phrases")).alias("hub")).select("bucket", "hub.node", "hub.phrases")
    pairs = waiting.alias("w").join(hubs.alias("h"), "bucket").where("w.node != h.node").select(
        F.least("w.node", "h.node").alias("a"), F.greatest("w.node", "h.node").alias("b"),
        # Texts of too different lengths can't be similar.
        (F.least("w.phrases", "h.phrases") >= SIMILARITY * F.greatest("w.phrases", "h.phrases")).alias("alike")).where("alike")
    links = stored(_linked(pairs.select("a", "b").distinct(), texts))
    # Classes in parts only mean a few more comparisons here.
    classes = stored(components(links, rounds=2))
    waiting = waiting.join(hubs.select("bucket", "node"), ["bucket", "node"], "left_anti").join(classes, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component"))
    classes = components(links.union(stored(_left_over(waiting, texts))))

    named = members.join(classes, "node", "left").select("doc_id", F.col("node").alias("words"), F.coalesce("component", "node").alias("node"))
    sizes = named.groupBy("node").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return named.join(sizes, "node").select("doc_id", "class_id", "class_size", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"), "words")


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the rows that ``near_classes`` keeps: one document of each class; all columns stay.

    Rows are told apart by id and text, so other texts with the id of a copy, or without one, stay.
    """
    gone = _classes_of_texts(docs, doc_id, text).where("not kept").select(F.col("doc_id").alias("_gone"), F.col("words").alias("_words")).distinct()
    return docs.join(gone, F.col(doc_id).eqNullSafe(F.col("_gone")) & (text_node(F.col(text)) == F.col("_words")), "left_anti")
