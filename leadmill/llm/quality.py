"""Text quality learned from trusted good documents and unlabelled ones.

Positive-unlabelled learning: the share of good documents among all is estimated first,
then a classifier minimises the non-negative unbiased risk. Its inputs are shape
statistics of the whole text (kinds of characters, repetition, lengths), each cut into
bins with a weight of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from leadmill.llm import words
from leadmill.llm.labelled import sample_ids

# Documents that a classifier is fitted on; more don't change so few weights.
MAX_POSITIVE, MAX_UNLABELLED = 10_000, 20_000
BINS = 16

# Kind of each byte: 0 small and non-ASCII letters, 1 capitals, 2 digits, 3 spaces, then punctuation.
_KINDS = np.zeros(256, dtype=np.int64)
_KINDS[:128] = 9
_KINDS[ord("a"):ord("z") + 1] = 0
_KINDS[ord("A"):ord("Z") + 1] = 1
_KINDS[ord("0"):ord("9") + 1] = 2
_KINDS[[9, 11, 12, 13, 32]] = 3
_KINDS[10] = 4
for _kind, _marks in ((5, ".,;:'\"-()"), (6, "!?"), (7, "#$%&*@^~=+"), (8, "|<>{}[]/\\_")):
    _KINDS[[ord(c) for c in _marks]] = _kind
KINDS = 10
FEATURES = KINDS + 7


def features(texts: pa.Array) -> np.ndarray:
    """Statistics of every text, one row each; a text without words has zeros."""
    out = np.zeros((len(texts), FEATURES))
    for part in words.slices(texts):
        n, rows = part.rows, np.repeat(np.arange(part.rows), np.diff(part.offsets))
        kinds = np.bincount(rows * KINDS + _KINDS[part.data], minlength=n * KINDS).reshape(n, KINDS)
        own, of, count = part.hashes(), part.row_of_word(), part.counts
        some = np.maximum(1, count)
        again = np.flatnonzero((own[1:] == own[:-1]) & (of[1:] == of[:-1]))
        per_row = lambda where: np.bincount(where, minlength=n)
        different = lambda hashes, at: per_row(at[np.unique(hashes + words.mix(at.astype(np.uint64) + np.uint64(1)), return_index=True)[1]])
        runs = words.runs_of(own, 3)
        inside = np.flatnonzero(of[:len(runs)] == of[2:]) if len(runs) else np.zeros(0, np.int64)
        block = out[part.first_row:part.first_row + n]
        block[:, :KINDS] = kinds / np.maximum(1, kinds.sum(axis=1))[:, None]
        block[:, KINDS:] = np.stack([
            np.log1p(count), np.bincount(of, part.end - part.start, n) / some, per_row(of[again]) / some, different(own, of) / some,
            different(runs[inside], of[inside]) / np.maximum(1, per_row(of[inside])),
            kinds[:, 1] / np.maximum(1, kinds[:, 0] + kinds[:, 1]), kinds[:, 4] / some], axis=1)
    return out


@dataclass
class Model:
    """Bin edges of each statistic, a weight for every bin, and the estimated share of good texts."""

    edges: np.ndarray
    weights: np.ndarray
    prior: float

    def bins(self, x: np.ndarray) -> np.ndarray:
        found = np.stack([np.searchsorted(e, column, side="right") for e, column in zip(self.edges, x.T)], axis=1)
        return found + np.arange(FEATURES) * (BINS + 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.weights[self.bins(x)].sum(axis=1))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _descend(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 400) -> np.ndarray:
    """Bin weights by gradient steps with momentum. Without a prior, unlabelled texts count as bad ones."""
    w, mean, square = (np.zeros(FEATURES * (BINS + 1)) for _ in range(3))
    slope = lambda rows, by: np.bincount(rows.ravel(), np.repeat(by, FEATURES), len(w)) / max(1, len(rows))
    for step in range(1, steps + 1):
        p, u = _sigmoid(w[positive].sum(axis=1)), _sigmoid(w[unlabelled].sum(axis=1))
        if prior is None:
            gradient = slope(positive, p - 1) + slope(unlabelled, u)
        else:
            bad = -np.log1p(-u + 1e-12).mean() + prior * np.log1p(-p + 1e-12).mean()
            rest = slope(unlabelled, u) - prior * slope(positive, p)
            # A negative risk of bad texts is overfitting: then only that part is stepped back.
            gradient = prior * slope(positive, p - 1) + rest if bad >= 0 else -rest
        gradient += 1e-4 * w
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        w = w - 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return w


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among unlabelled ones, from scores that tell the two sets apart.

    Above any score, unlabelled texts hold at least that share of what good texts hold; the
    tightest such bound is taken, each with a margin for the size of the samples.
    """
    cuts = np.quantile(positive, np.linspace(0.01, 0.5, 50))
    good = (positive[None] >= cuts[:, None]).mean(axis=1)
    every = (unlabelled[None] >= cuts[:, None]).mean(axis=1)
    margin = np.sqrt(1 / len(positive)) + np.sqrt(1 / len(unlabelled))
    best = np.argmin((every + margin) / good)
    return float(np.clip(every[best] / good[best], 0.05, 0.95))


def train(positive: np.ndarray, unlabelled: np.ndarray) -> Model:
    """A model from the statistics of good texts and of unlabelled ones."""
    inner = np.linspace(0, 1, BINS + 1)[1:]
    # The first edge parts texts that have nothing of a kind from all others.
    edges = [np.concatenate([[1e-9], np.quantile(c[c > 0], inner[:-1]) if (c > 0).any() else np.ones(BINS - 1)]) for c in unlabelled.T]
    model = Model(np.sort(np.array(edges), axis=1), np.zeros(0), 0.5)
    p, u = model.bins(positive), model.bins(unlabelled)
    apart = _descend(p, u, None)
    model.prior = estimate_prior(apart[p].sum(axis=1), apart[u].sum(axis=1))
    model.weights = _descend(p, u, model.prior)
    return model


def fit(docs: DataFrame, good: DataFrame, text: str = "text", max_positive: int = MAX_POSITIVE, max_unlabelled: int = MAX_UNLABELLED) -> Model:
    """Learn from the documents whose ``doc_id`` is in ``good`` and from unlabelled ones.

    Samples are bounded by ``max_positive`` and ``max_unlabelled`` ids, held-out documents
    are left out, and only statistics of the sampled texts reach this process. Without any
    good document, all texts score one half.
    """
    picked = sample_ids(good, max_positive).withColumn("good", F.lit(True)).unionByName(
        sample_ids(docs, max_unlabelled).withColumn("good", F.lit(False)))
    rows = docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(picked), "doc_id").select("text", "good", "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(list(features(batch.column(0))), pa.list_(pa.float64()))], ["good", "doc_id", "x"])

    found = rows.mapInArrow(run, "good boolean, doc_id long, x array<double>").toArrow().sort_by([("doc_id", "ascending"), ("good", "ascending")])
    x, is_good = np.array(found["x"].to_pylist()).reshape(-1, FEATURES), found["good"].to_numpy()
    if not is_good.any() or is_good.all():
        return Model(np.ones((FEATURES, BINS)), np.zeros(FEATURES * (BINS + 1)), 0.5)
    return train(x[is_good], x[~is_good])


def score(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row. Null counts as empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(model.score(features(batch.column(0))))], ["doc_id", "score"])

    return docs.select(F.col(text).alias("text"), F.col(doc_id).alias("doc_id")).mapInArrow(
        run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, score double")
