"""Client matching: fit of each lead against the active client profiles.

Fit starts at 4: +3 when the evidence (lower(category + ' ' + context)) contains the
client's non-empty category or any category/service term, +2 when the lead's city is
inside the service area or equals the client's city, +1 for a budget within the
client's range, +1 for any keyword, -3 for any negative keyword; capped at 10.
The best client per lead has the highest fit, ties to the lowest id, and counts as a
match from fit 5 up; otherwise the lead is unmatched with fit 3.

Plan: profiles are a small dimension (hundreds to a few thousand rows). They are
compiled once on the driver behind a row-count check and broadcast; leads stay where
they are and each partition is scored in Arrow batches (an Aho-Corasick automaton finds
every profile term in a lead's text in one pass). No shuffle of the leads and no
(lead, client) pair rows for best-client: the clients that meet a rule are the bits of
one integer, so a rule is applied to all of them at once. Profile sets larger than one
pass holds are scored in id-ordered slices and the per-slice winners are combined by
an exact max per lead.
"""

from __future__ import annotations

import functools
import itertools
import uuid
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from leadmill.functions import rules as R
from leadmill.session import ship_package

try:
    import ahocorasick
except ImportError:
    ahocorasick = None

# Profiles broadcast at a time; leads pass one slice after the other.
PROFILES_PER_SLICE = 20_000
# A term of fewer clients keeps their places instead of a bit for every client.
RARE_TERM = 8
# Largest (leads x profiles) cell count scored at once inside a task.
CELLS_PER_CHUNK = 4_000_000

PROFILE_FIELDS = ("id", "name", "category", "city", "service_area", "min_budget", "max_budget",
                  "category_terms", "service_terms", "keyword_terms", "negative_terms")


def _bits(chosen: np.ndarray) -> int:
    """An integer with bit i set where ``chosen[i]`` is true."""
    return int.from_bytes(np.packbits(chosen, bitorder="little").tobytes(), "little")


def _union(masks: list, terms: set[int]) -> int:
    """All clients of some terms."""
    out = 0
    for t in terms:
        if isinstance(masks[t], int):
            out |= masks[t]
        else:
            for place in masks[t]:
                out |= 1 << place
    return out


class ProfileSet:
    """Profiles compiled for vectorized scoring; built once per Python worker."""

    def __init__(self, rows: list[tuple]):
        rows = sorted(rows, key=lambda r: r[0])
        self.ids = np.array([r[0] for r in rows], dtype=np.int64)
        self.names = [r[1] for r in rows]
        self.category = [(r[2] or "").lower() for r in rows]
        self.city = [(r[3] or "").lower() for r in rows]
        self.area = [(r[4] or "").lower() for r in rows]
        self.min_budget = np.array([r[5] for r in rows], dtype=np.int64)
        self.max_budget = np.array([r[6] for r in rows], dtype=np.int64)
        self.category_terms = [list(r[7] or []) for r in rows]
        term_index: dict[str, int] = {}
        fit_sets, kw_sets, neg_sets = [], [], []

        def add(term: str, target: list, j: int):
            if not term:
                return
            t = term_index.setdefault(term, len(term_index))
            while len(target) <= t:
                target.append([])
            target[t].append(j)

        for j, r in enumerate(rows):
            if self.category[j]:
                add(self.category[j], fit_sets, j)
            for term in list(r[7] or []) + list(r[8] or []):
                add(term, fit_sets, j)
            for term in r[9] or []:
                add(term, kw_sets, j)
            for term in r[10] or []:
                add(term, neg_sets, j)
        self.terms = list(term_index)
        n_terms = len(self.terms)

        def as_arrays(sets):
            sets = sets + [[] for _ in range(n_terms - len(sets))]
            return [np.unique(np.array(s, dtype=np.int64)) for s in sets]

        self.fit_clients = as_arrays(fit_sets)
        self.kw_clients = as_arrays(kw_sets)
        self.neg_clients = as_arrays(neg_sets)
        self._automaton = None
        if ahocorasick is not None and n_terms:
            auto = ahocorasick.Automaton()
            for t, term in enumerate(self.terms):
                auto.add_word(term, t)
            auto.make_automaton()
            self._automaton = auto
        self._city_cache: dict[str, np.ndarray] = {}
        self._places = np.arange(len(rows))
        self._masks = None

    def term_hits(self, text: str) -> set[int]:
        if self._automaton is not None:
            return {t for _, t in self._automaton.iter(text)}
        return {t for t, term in enumerate(self.terms) if term in text}

    def city_row(self, city: str) -> np.ndarray:
        row = self._city_cache.get(city)
        if row is None:
            row = np.array([(city in a) or (city == c) for a, c in zip(self.area, self.city)], dtype=bool)
            self._city_cache[city] = row
        return row

    def masks(self) -> tuple[list, list, list]:
        """The clients of every term as the bits of an integer, by category, keyword and negative keyword."""
        if self._masks is None:
            as_mask = lambda ids: tuple(ids.tolist()) if len(ids) < RARE_TERM else _bits(np.isin(self._places, ids))
            self._masks = tuple([as_mask(ids) for ids in sets] for sets in (self.fit_clients, self.kw_clients, self.neg_clients))
        return self._masks

    def best(self, category, city, context, budget):
        """For each lead its evidence, the place and fit of the best client, and which rules that client meets."""
        evidence = [f"{a} {b}".lower() for a, b in zip(category, context)]
        everyone = (1 << len(self.ids)) - 1
        in_range = functools.lru_cache(1024)(lambda b: _bits((self.min_budget <= b) & (b <= self.max_budget)))
        in_city = functools.lru_cache(1024)(lambda c: _bits(self.city_row(c)))
        rows = []
        for text, place, value in zip(evidence, city, budget.tolist()):
            hits = self.term_hits(text)
            by_term = [_union(masks, hits) for masks in self.masks()]
            rules = (by_term[0], in_city(place.lower()), in_range(value), *by_term[1:])
            levels = {R.FIT_BASE: everyone}
            for met, points in zip(rules, (3, 2, 1, 1, -3)):
                after: dict[int, int] = {}
                for fit, clients in levels.items():
                    yes = clients & met
                    for total, part in ((fit + points, yes), (fit, clients ^ yes)):
                        if part:
                            after[total] = after.get(total, 0) | part
                levels = after
            top = min(max(levels), R.FIT_CAP)
            clients = functools.reduce(int.__or__, (part for fit, part in levels.items() if fit >= top))
            first = (clients & -clients).bit_length() - 1  # the lowest id
            rows.append((first, top, *(bool(met >> first & 1) for met in rules[1:])))
        return evidence, *map(np.array, zip(*rows))

    def score(self, category, city, context, budget):
        """Per-rule hit matrices and the capped fit matrix for a batch of leads."""
        n, size = len(category), len(self.ids)
        evidence = [f"{a} {b}".lower() for a, b in zip(category, context)]
        hit_cat = np.zeros((n, size), dtype=bool)
        hit_kw = np.zeros((n, size), dtype=bool)
        hit_neg = np.zeros((n, size), dtype=bool)
        for i, text in enumerate(evidence):
            for t in self.term_hits(text):
                hit_cat[i, self.fit_clients[t]] = True
                hit_kw[i, self.kw_clients[t]] = True
                hit_neg[i, self.neg_clients[t]] = True
        hit_city = np.stack([self.city_row(c.lower()) for c in city]) if n else np.zeros((0, size), bool)
        b = np.asarray(budget, dtype=np.int64)[:, None]
        hit_budget = (self.min_budget[None, :] <= b) & (b <= self.max_budget[None, :])
        fit = (R.FIT_BASE + 3 * hit_cat.astype(np.int16) + 2 * hit_city + hit_budget + hit_kw
               - 3 * hit_neg.astype(np.int16))
        fit = np.minimum(fit, R.FIT_CAP)
        return evidence, fit, hit_cat, hit_city, hit_budget, hit_kw, hit_neg

    def reason_category(self, j: int, evidence: str) -> bool:
        """Category reason: the client's category (an empty one counts) or a category term."""
        cat = self.category[j]
        return cat in evidence or any(t in evidence for t in self.category_terms[j])


_WORKER_CACHE: dict[str, list[ProfileSet]] = {}


def _profile_sets(token: str, slices: list) -> list[ProfileSet]:
    sets = _WORKER_CACHE.get(token)
    if sets is None:
        _WORKER_CACHE.clear()
        sets = _WORKER_CACHE[token] = [ProfileSet(bc.value) for bc in slices]
    return sets


def _slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    rows = max(1, CELLS_PER_CHUNK // max(1, size))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def _lead_arrays(part: pa.RecordBatch):
    return (part.column("category").to_pylist(), part.column("city").to_pylist(),
            part.column("context").to_pylist(),
            np.asarray(part.column("budget").to_numpy(zero_copy_only=False), dtype=np.int64))


MATCH_FIELDS = (("matched_client_id", pa.int64()), ("matched_client_name", pa.string()),
                ("client_fit", pa.int32()), ("best_fit", pa.int32()),
                ("hit_category", pa.bool_()), ("hit_city", pa.bool_()), ("hit_budget", pa.bool_()),
                ("hit_keywords", pa.bool_()), ("hit_negative", pa.bool_()))
MATCH_DDL = ", ".join(f"{name} {ddl}" for (name, _), ddl in zip(
    MATCH_FIELDS, ("bigint", "string", "int", "int", "boolean", "boolean", "boolean", "boolean", "boolean")))


def _best_fn(token: str, slices: list):
    """Compare each lead's best client so far with the best one of every slice (a lower id wins ties)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            if part.num_rows:
                category, city, context, budget = _lead_arrays(part)
                own = dict(zip(part.schema.names, part.columns))
                for ps in _profile_sets(token, slices):
                    evidence, best, best_fit, h_city, h_bud, h_kw, h_neg = ps.best(category, city, context, budget)
                    best_fit = best_fit.astype(np.int32)
                    matched = best_fit >= R.MIN_MATCH_FIT
                    reason_cat = np.array([ps.reason_category(j, e) for j, e in zip(best, evidence)], dtype=bool)
                    new = (pa.array(ps.ids[best], mask=~matched),
                           pa.array([ps.names[j] if m else None for j, m in zip(best, matched)], pa.string()),
                           pa.array(np.where(matched, best_fit, R.UNMATCHED_FIT).astype(np.int32)),
                           pa.array(best_fit), pa.array(reason_cat), pa.array(h_city), pa.array(h_bud), pa.array(h_kw), pa.array(h_neg))
                    better = pc.fill_null(pc.greater(new[3], own["best_fit"]), True)
                    own |= {name: pc.if_else(better, value, own[name]) for (name, _), value in zip(MATCH_FIELDS, new)}
                yield pa.RecordBatch.from_arrays(list(own.values()), names=list(own))
    return run


def _pairs_fn(token: str, bc, key: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ps, = _profile_sets(token, [bc])
        size = len(ps.ids)
        if size == 0:
            return
        for batch in batches:
            for part in _slices(batch, size):
                category, city, context, budget = _lead_arrays(part)
                _, fit, *_ = ps.score(category, city, context, budget)
                keys = np.asarray(part.column(key).to_numpy(zero_copy_only=False), dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(keys, size)), pa.array(np.tile(ps.ids, part.num_rows)),
                     pa.array(fit.reshape(-1).astype(np.int32))], names=[key, "client_id", "fit"])
    return run


def _profile_slices(profiles: DataFrame) -> Iterator[list[tuple]]:
    """The active profiles in id order, in slices of bounded size."""
    rows = map(tuple, profiles.select(*PROFILE_FIELDS).orderBy("id").toLocalIterator())
    while part := list(itertools.islice(rows, PROFILES_PER_SLICE)):
        yield part


def best_client(leads: DataFrame, profiles: DataFrame, key: str = "seq") -> DataFrame:
    """Append the best active client to each lead.

    ``leads`` needs ``key``, category, city, context and a non-NULL budget; every other
    column passes through. Adds matched_client_id, client_fit and the rule hits of the
    chosen client (hit_category is the category *reason*: an empty category counts,
    service terms do not). ``profiles`` are matchable profiles restricted to active ones.
    """
    spark = leads.sparkSession
    ship_package(spark)
    kinds = dict(zip((name for name, _ in MATCH_FIELDS), (part.split()[1] for part in MATCH_DDL.split(", "))))
    out = leads.withColumns({"budget": F.col("budget").cast("bigint"), **{name: F.lit(None).cast(kind) for name, kind in kinds.items()},
                             "client_fit": F.lit(R.UNMATCHED_FIT).cast("int")})
    # All slices in one pass, so that the leads go to Python and back only once.
    slices = [spark.sparkContext.broadcast(rows) for rows in _profile_slices(profiles)]
    if slices:
        out = out.mapInArrow(_best_fn(uuid.uuid4().hex, slices), out.schema)
    return out.drop("best_fit")


PAIR_DDL = "{key} bigint, client_id bigint, fit int"


def client_fit_pairs(leads: DataFrame, profiles: DataFrame, key: str = "seq") -> DataFrame:
    """Fit of every (lead, active client) pair: key, client_id, fit."""
    spark = leads.sparkSession
    ship_package(spark)
    inp = leads.select(F.col(key).cast("bigint").alias(key), "category", "city", "context",
                       F.col("budget").cast("bigint").alias("budget"))
    out = None
    for rows in _profile_slices(profiles):
        bc = spark.sparkContext.broadcast(rows)
        part = inp.mapInArrow(_pairs_fn(uuid.uuid4().hex, bc, key), PAIR_DDL.format(key=key))
        out = part if out is None else out.unionByName(part)
    return spark.createDataFrame([], PAIR_DDL.format(key=key)) if out is None else out
