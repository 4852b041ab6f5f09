"""Remove passages that were written earlier in the corpus: windows of words seen before.

Every window of ``WINDOW`` words contains a phrase of ``PHRASE`` words with the smallest
hash; equal windows have the same one. The phrases that recur anywhere in the corpus are sent
to the shards of documents that hold them. A shard confirms their texts, compiles them into an
Aho-Corasick automaton and streams its documents through it, which gives every place where
a repeated window can be.

Neighbouring windows with the same phrase form a segment, and a repeated passage consists
of equal segments but for its ends. So segments are compared across the corpus first, and
single windows only where one phrase occurs in different segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from leadmill.llm import words
from leadmill.session import cut_lineage

WINDOW = 20
PHRASE = 8
# Each task compiles its automata for this many shards one after the other.
SHARDS_PER_TASK = 4
LAST_ID = (1 << 63) - 1
# Texts travel between tasks compressed.
CODEC = pa.Codec("zstd")
# Hashes are compared by their upper bits; the lower ones hold the place in a slice.
PLACE_BITS = np.uint64(28)

SEGMENT = "phrase long, segment long, id long, version long, start int, windows array<long>"


def _sliding_minimum(x: np.ndarray, n: int) -> np.ndarray:
    """The minimum of every ``n`` neighbours; entry ``i`` starts at ``i``."""
    width = 1
    while width < n:
        step = min(width, n - width)
        x = np.minimum(x[:-step], x[step:]) if len(x) > step else x[:0]
        width += step
    return x


class Segments:
    """Runs of windows that have their smallest phrase in common, in the texts of one slice."""

    def __init__(self, part: words.Words):
        self.words = part
        self.hashes = part.hashes()
        rows = part.row_of_word()
        phrases = words.runs_of(self.hashes, PHRASE)
        packed = (phrases >> PLACE_BITS << PLACE_BITS) | np.arange(len(phrases), dtype=np.uint64)
        least = _sliding_minimum(packed, WINDOW - PHRASE + 1)
        # Windows lie in one text.
        starts = np.flatnonzero(np.arange(len(least)) + WINDOW <= part.first[1:][rows[:len(least)]])
        places = (least[starts] & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
        opens = np.flatnonzero(np.diff(places, prepend=-1) != 0)
        self.place = places[opens]
        self.phrase = phrases[self.place]
        self.start = starts[opens]
        self.count = np.diff(np.append(opens, len(starts)))
        self.row = rows[self.start]

    def texts(self, at: np.ndarray) -> list[bytes]:
        """The phrases of some segments, their words joined by one space."""
        data, part = self.words.data, self.words
        return [b" ".join(data[i:j].tobytes().split()) for i, j in zip(part.start[self.place[at]].tolist(), part.end[self.place[at] + PHRASE - 1].tolist())]

    def located(self, automaton: ahocorasick.Automaton) -> np.ndarray:
        """Indexes of the segments whose phrase the automaton finds."""
        part, data, found = self.words, self.words.data.tobytes(), []
        for row in np.unique(self.row).tolist():
            first, last = int(part.first[row]), int(part.first[row + 1])
            # One character for each byte, so that places count bytes.
            line = (b" " + b" ".join(data[part.offsets[row]:part.offsets[row + 1]].split()) + b" ").decode("latin-1")
            places = np.fromiter((end for end, _ in automaton.iter(line)), dtype=np.int64)
            found.append(first + np.searchsorted(np.cumsum(part.end[first:last] - part.start[first:last] + 1), places) - PHRASE + 1)
        return np.flatnonzero(np.isin(self.place, np.concatenate(found))) if found else np.zeros(0, dtype=np.int64)


def _compressed(texts: pa.Array) -> pa.Array:
    return pa.array([CODEC.compress(t.as_buffer()).to_pybytes() for t in texts.cast(pa.large_binary())], pa.binary())


def _expanded(packed: pa.Array, sizes: pa.Array) -> list[bytes]:
    return [CODEC.decompress(p.as_buffer(), n).to_pybytes() for p, n in zip(packed, sizes.to_pylist())]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text, the last column, by its compressed bytes."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], _compressed(batch.columns[-1])], [*batch.schema.names[:-1], "packed"])


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest phrase of each segment, by its hash, with the shard of its document."""
    for batch in batches:
        shards = batch.column(1).to_numpy()
        for part in words.slices(batch.column(0)):
            own = Segments(part)
            yield pa.RecordBatch.from_arrays([pa.array(words.signed(own.phrase)), pa.array(shards[part.first_row + own.row])], ["phrase", "shard"])


def _repeated_segments(phrases: list[np.ndarray], documents: list[tuple[int, int, bytes]]) -> Iterator[pa.RecordBatch]:
    """Segments of one shard's documents that hold a phrase which recurs in the corpus."""
    if not phrases or not documents:
        return
    recurring = np.concatenate(phrases).view(np.uint64)
    ids, versions = (np.array([d[i] for d in documents], dtype=np.int64) for i in (0, 1))
    texts = pa.array([d[2] for d in documents], pa.large_binary()).cast(pa.large_string())
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for part in words.slices(texts):
        own = Segments(part)
        for phrase in set(own.texts(np.flatnonzero(np.isin(own.phrase, recurring)))):
            automaton.add_word(f" {phrase.decode('latin-1')} ")
    if not len(automaton):
        return
    automaton.make_automaton()
    for part in words.slices(texts):
        own = Segments(part)
        at = own.located(automaton)
        start, count = own.start[at], own.count[at]
        offsets = np.append(0, np.cumsum(count)).astype(np.int32)
        each = np.repeat(start - offsets[:-1], count) + np.arange(offsets[-1])
        row = own.row[at]
        yield pa.RecordBatch.from_arrays(
            [pa.array(words.signed(own.phrase[at])), pa.array(words.signed(words.spans(own.hashes, start, start + count + WINDOW - 1))),
             pa.array(ids[part.first_row + row]), pa.array(versions[part.first_row + row]), pa.array((start - part.first[row]).astype(np.int32)),
             pa.ListArray.from_arrays(offsets, pa.array(words.signed(words.spans(own.hashes, each, each + WINDOW))))],
            ["phrase", "segment", "id", "version", "start", "windows"])


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Handle one shard after the other; hashing the documents bounds the text of a shard."""
    shard, phrases, documents = None, [], []
    for batch in batches:
        shards = batch["shard"].to_numpy()
        edges = np.flatnonzero(np.diff(shards)) + 1
        for low, high in zip([0, *edges], [*edges, len(shards)]):
            if high > low and shards[low] != shard:
                yield from _repeated_segments(phrases, documents)
                shard, phrases, documents = shards[low], [], []
            part = batch.slice(low, high - low)
            phrases.append(part["phrase"].drop_null().to_numpy())
            part = part.filter(part["packed"].is_valid())
            documents += zip(part["id"].to_pylist(), part["version"].to_pylist(), _expanded(part["packed"], part["bytes"]))
    yield from _repeated_segments(phrases, documents)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words that repeated windows cover."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            texts, counts, removed = [], [], []
            for text, runs in zip(_expanded(part["packed"], part["bytes"]), part["runs"]):
                own = text.split()
                keep = np.ones(len(own), dtype=bool)
                if runs.is_valid:
                    start, count = (runs.values.field(i).to_numpy() for i in (0, 1))
                    edges = np.bincount(start, minlength=len(own) + 1) - np.bincount(start + count + WINDOW - 1, minlength=len(own) + 1)
                    keep = np.cumsum(edges[:-1]) == 0
                texts.append(b" ".join(own if keep.all() else [own[i] for i in np.flatnonzero(keep)]))
                counts.append(len(own))
                removed.append(len(own) - int(keep.sum()))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])


def repeats(rows: DataFrame) -> DataFrame:
    """Runs of windows of ``rows`` (id, version, text) that equal earlier ones: id, version, start, count."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id", "version"), F.lit(tasks * SHARDS_PER_TASK)).cast("int"))
    marks = rows.select("text", "shard").mapInArrow(_phrases, "phrase long, shard int")
    recurring = marks.groupBy("phrase").agg(F.count("*").alias("n"), F.collect_set("shard").alias("shards")).where("n > 1")
    packed = rows.select("shard", "id", "version", F.octet_length("text").alias("bytes"), "text").mapInArrow(
        _pack, "shard int, id long, version long, bytes int, packed binary")
    together = recurring.select(F.explode("shards").alias("shard"), "phrase").unionByName(packed, allowMissingColumns=True)
    dealt = together.repartitionById(tasks, F.expr(f"shard div {SHARDS_PER_TASK}").cast("int")).sortWithinPartitions("shard")
    found = cut_lineage(dealt.mapInArrow(_by_shard, SEGMENT), "segments")

    # Of equal segments, all windows of all but the first are repeats.
    key = ["phrase", "segment"]
    place = F.struct("id", "start")
    firsts = cut_lineage(found.groupBy(*key).agg(F.min(place).alias("first"), F.max(place).alias("last")), "first-segments")
    later = found.join(firsts.where("first != last").select(*key, "first"), key).where(place != F.col("first"))
    later = later.select("id", "version", "start", F.size("windows").alias("count"))

    # Different segments with the same phrase may still share windows; the first of each stands for its equals.
    mixed = firsts.groupBy("phrase").agg(F.count("*").alias("n")).where("n > 1").select("phrase")
    chosen = found.join(firsts.join(mixed, "phrase").select(*key, "first"), key).where(place == F.col("first"))
    single = cut_lineage(chosen.select("phrase", "id", "version", "start", F.posexplode("windows").alias("at", "window")).select(
        "phrase", "window", "id", "version", (F.col("start") + F.col("at")).alias("start")), "single-windows")
    earliest = single.groupBy("phrase", "window").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    again = single.join(earliest, ["phrase", "window"]).where(place != F.col("first"))
    return later.union(again.select("id", "version", "start", F.lit(1).alias("count")))


def drop_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if a window of ``WINDOW`` words that covers it also starts earlier: in a
    document with a smaller id (null comes last), or before in the same one. Rows that
    share an id count as one place, so they don't remove each other's windows. Kept words
    are joined by one space; null and short texts lose nothing; an empty table gives an
    empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.select("doc_id", F.coalesce("doc_id", F.lit(LAST_ID)).cast("long").alias("id"), F.xxhash64("text").alias("version"), "text")
    runs = repeats(rows.drop("doc_id")).groupBy("id", "version").agg(F.collect_set(F.struct("start", "count")).alias("runs"))
    kind = docs.schema[doc_id].dataType.simpleString()
    packed = rows.select("doc_id", "id", "version", F.octet_length("text").alias("bytes"), "text").mapInArrow(
        _pack, f"doc_id {kind}, id long, version long, bytes int, packed binary")
    return packed.join(runs, ["id", "version"], "left").mapInArrow(_without, f"doc_id {kind}, n_words long, n_removed long, kept_text string")
