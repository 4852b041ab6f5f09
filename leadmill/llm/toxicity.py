"""Toxic sentences and documents, learned from labels of whole documents.

Multiple-instance learning: a document is toxic if any of its sentences is, so sentence
scores are combined by noisy-or, and their weights are fitted to the labels of documents.
The sentences that make a document toxic are then those with high scores.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from leadmill.llm.labelled import held_out
from leadmill.llm.lineage import stored

# Labelled documents and words that the model is fitted on.
MAX_LABELLED, MAX_WORDS = 20_000, 5_000
SENTENCE_END = re.compile(r"[.!?\n]+")
WORD = re.compile(r"[^\W_]+")
OFFENDING = 0.5


@dataclass
class Model:
    """Weights of telling words; ``floor`` is how often a document without any is toxic."""

    weights: dict[str, float]
    bias: float
    floor: float
    words: frozenset[str] = field(init=False)

    def __post_init__(self):
        self.words = frozenset(self.weights)

    def sentence_scores(self, text: str) -> list[tuple[str, float]]:
        """The sentences that hold telling words, with their scores."""
        found = []
        for sentence in SENTENCE_END.split(text):
            telling = self.words.intersection(WORD.findall(sentence.lower()))
            if telling:
                found.append((sentence.strip(), float(_sigmoid(self.bias + sum(self.weights[w] for w in sorted(telling))))))
        return found

    def judge(self, text: str | None) -> tuple[float, list[str]]:
        """Score of a document and its offending sentences."""
        if not text or self.words.isdisjoint(WORD.findall(text.lower())):
            return self.floor, []
        scores = self.sentence_scores(text)
        clean = (1 - self.floor) * float(np.prod([1 - s for _, s in scores]))
        return 1 - clean, [sentence for sentence, s in scores if s >= OFFENDING]


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train(bags: list[tuple[int, list[list[int]]]], n_words: int, floor: float, steps: int = 500) -> tuple[np.ndarray, float]:
    """Weights of words and the bias, from documents as (label, word numbers of each sentence)."""
    labels = np.array([y for y, _ in bags], dtype=bool)
    document = np.array([d for d, (_, sentences) in enumerate(bags) for _ in sentences], dtype=np.int64)
    sentences = [s for _, own in bags for s in own]
    word = np.array([w for s in sentences for w in s], dtype=np.int64)
    sentence = np.repeat(np.arange(len(sentences)), [len(s) for s in sentences])
    w = np.zeros(n_words + 1)
    w[-1] = -1.0
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p = _sigmoid(w[-1] + np.bincount(sentence, w[word], len(sentences)))
        clean = (1 - floor) * np.exp(np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-12)), len(bags)))
        # How the loss changes with the logarithm of a document's chance to be clean.
        slope = np.where(labels, clean / np.maximum(1 - clean, 1e-9), -1.0)
        each = -p * slope[document]
        gradient = np.append(np.bincount(word, each[sentence], n_words), each.sum()) / max(1, len(bags)) + 1e-5 * w
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        w = w - 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", max_labelled: int = MAX_LABELLED, max_words: int = MAX_WORDS) -> Model:
    """Learn from ``labels`` (``doc_id``, ``toxic``) of at most ``max_labelled`` documents, none of them held out.

    Words that are at least twice as frequent in toxic documents as in others, and not by
    chance, become telling words, ``max_words`` at most. Without toxic documents there are
    none, and all texts score 0.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    rows = docs.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")
    rows = stored(rows.select("text", "toxic", "doc_id"))

    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                own = sorted(set(WORD.findall(t.as_py().lower())))
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array([toxic] * len(own), pa.int32())], ["word", "toxic"])

    count = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bad, good = count.get(1, 0), count.get(0, 0)
    if not bad:
        return Model({}, 0.0, 0.0)
    in_bad, in_good = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    share = lambda n, of: (n + 0.5) / (of + 1.0)
    counted = rows.mapInArrow(different, "word string, toxic int").groupBy("word").agg(in_bad.alias("bad"), in_good.alias("good"))
    ratio = F.log(share(F.col("bad"), bad) / share(F.col("good"), good))
    sure = ratio / F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    telling = counted.where((F.col("bad") > 1) & (ratio > float(np.log(2)))).orderBy(sure.desc(), "word").where(sure > 2).limit(max_words)
    vocabulary = {r.word: i for i, r in enumerate(telling.collect())}

    def sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for t in batch.column(0).to_pylist():
                own = ({vocabulary[w] for w in WORD.findall(s.lower()) if w in vocabulary} for s in SENTENCE_END.split(t))
                out.append([sorted(s) for s in own if s])
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(out, pa.list_(pa.list_(pa.int32())))], ["toxic", "doc_id", "s"])

    bags = rows.mapInArrow(sentences, "toxic int, doc_id long, s array<array<int>>").toArrow().sort_by("doc_id").to_pylist()
    plain = [b["toxic"] for b in bags if not b["s"]]
    floor = min(0.4, (sum(plain) + 0.01) / (len(plain) + 1))
    weights, bias = train([(b["toxic"], b["s"]) for b in bags if b["s"]], len(vocabulary), floor)
    return Model({w: float(weights[i]) for w, i in vocabulary.items()}, bias, floor)


def score(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``offending`` sentences of every row. Null counts as empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [model.judge(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([s for s, _ in judged], pa.float64()),
                                              pa.array([o for _, o in judged], pa.list_(pa.string()))], ["doc_id", "score", "offending"])

    return docs.select(F.col(text).alias("text"), F.col(doc_id).alias("doc_id")).mapInArrow(
        run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, score double, offending array<string>")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = OFFENDING) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; all columns and repeated rows stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.filter(pa.array([model.judge(t.as_py())[0] < threshold for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
