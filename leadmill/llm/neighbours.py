"""Approximate nearest neighbours by inner product, with one small-world graph per shard.

Vectors are dealt to shards by their ids. A task builds the graph of a shard and stores it
as flat neighbour arrays, a row per vector. For a search, every query is sent to every
shard; a task loads one graph at a time and streams the queries through it, and the shards'
results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from leadmill.llm import graph
from leadmill.session import cut_lineage

# Vectors in a shard. Larger shards need fewer searches per query and more memory in a task.
SHARD_ROWS = 8_192

GRAPH = "size int, shard int, node int, ids array<long>, vector array<double>, links array<int>"


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be compared."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where("vec_id is not null and vector is not null").where(finite).where(F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], bool, pa.RecordBatch]]:
    """Pieces of batches that are of one (size, shard), and of vectors or of queries only."""
    for batch in batches:
        if batch.num_rows:
            size, shard = batch["size"].to_numpy(), batch["shard"].to_numpy()
            query = batch["query"].to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(size) != 0) | (np.diff(shard) != 0) | (query[1:] != query[:-1])) + 1
            for low, high in zip([0, *edges], [*edges, batch.num_rows]):
                yield (size[low], shard[low]), bool(query[low]), batch.slice(low, high - low)


def _graph_rows(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The graph of one shard, a row for each vector."""
    table = pa.Table.from_batches(parts).combine_chunks()
    levels = graph.build(graph.levelled(_matrix(table["vector"].combine_chunks())))
    # All levels of a node in one flat array, the base first.
    links = [np.concatenate([level[i] for level in levels if i < len(level)]) for i in range(len(table))]
    table = table.append_column("node", pa.array(np.arange(len(table)), pa.int32())).append_column("links", pa.array(links, pa.list_(pa.int32())))
    yield from table.select(["size", "shard", "node", "ids", "vector", "links"]).to_batches(1000)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, key = [], None
    for part_key, _, part in _runs(batches):
        if waiting and part_key != key:
            yield from _graph_rows(waiting)
            waiting = []
        key = part_key
        waiting.append(part)
    if waiting:
        yield from _graph_rows(waiting)


def build_index(vectors: DataFrame, k: int, vec_id: str = "vec_id", embedding: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Stored graphs over all different vectors, for searches of up to ``k`` neighbours.

    Equal vectors are one node with their ``k + 1`` smallest ids: a search never needs more
    of them. Rows with null ids and vectors that are null, zero, or hold null or non-finite
    components are left out; vectors of different lengths are never compared.
    """
    spark = vectors.sparkSession
    # The limit per vector applies before the shuffle, so a very frequent one stays small.
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows = usable(vectors, vec_id, embedding).withColumn("_n", smallest).where(F.col("_n") <= k + 1)
    rows = rows.groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
    rows = cut_lineage(rows, "different-vectors")
    shards = max(1, -(-rows.count() // shard_rows))
    place = F.xxhash64(F.col("ids")[0])
    rows = rows.select(F.size("vector").alias("size"), F.pmod(place, F.lit(shards)).cast("int").alias("shard"), "ids", "vector",
                       F.xxhash64(place).alias("place"), F.lit(False).alias("query"))
    # The order within a shard is random, so the nodes of the upper levels are a random sample.
    dealt = rows.repartitionById(shards, F.col("shard")).sortWithinPartitions("size", "shard", "place")
    return cut_lineage(dealt.mapInArrow(_build, GRAPH), "neighbour-graphs")


def _products(queries: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Inner products in double precision, summed from the first component to the last."""
    total = np.zeros(found.shape[:2])
    for i in range(queries.shape[1]):
        total += queries[:, None, i] * found[:, :, i]
    return total


class Shard:
    """A loaded graph with the vectors and ids of its nodes."""

    def __init__(self, parts: list[pa.RecordBatch]):
        table = pa.Table.from_batches(parts).combine_chunks()
        self.vectors, self.ids = _matrix(table["vector"].combine_chunks()), table["ids"].to_pylist()
        self.points = graph.levelled(self.vectors)
        column = table["links"].combine_chunks()
        links, starts = column.flatten().to_numpy(), np.append(0, np.cumsum(column.value_lengths().to_numpy()))
        self.levels = [links[starts[:n, None] + level * graph.LINKS + np.arange(graph.LINKS)]
                       for level, n in enumerate(graph.prefix_sizes(len(table)))]

    def search(self, names: list[int], queries: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
        """(query id, vector id, score) of the ``k`` best ids for each query."""
        found = graph.nearest(self.points, self.levels, queries, max(graph.BEAM, 2 * k))
        scores = np.where(found < 0, -np.inf, _products(queries, self.vectors[found]))
        order = np.argsort(-scores, axis=1, kind="stable")
        for name, nodes, own, by in zip(names, found, scores, order):
            # Every node but the query's own gives an id; those that tie with the last one may win by theirs.
            last = own[by[min(k, len(by) - 1)]]
            hits = [(-own[i], v) for i in by if nodes[i] >= 0 and own[i] >= last for v in self.ids[nodes[i]] if v != name]
            yield from ((name, v, -s) for s, v in sorted(hits)[:k])


def _finder(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, key, shard = [], None, None
        for part_key, is_query, part in _runs(batches):
            if not is_query:
                if part_key != key:
                    waiting, key, shard = [], part_key, None
                waiting.append(part)
            elif part_key == key:  # else the shard has no vectors of this length
                shard = shard or Shard(waiting)
                names = [i[0] for i in part["ids"].to_pylist()]
                for at in range(0, len(names), 1000):
                    hits = list(shard.search(names[at:at + 1000], _matrix(part["vector"].slice(at, 1000)), k))
                    if hits:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*hits), (pa.int64(), pa.int64(), pa.float64()))],
                                                         ["query_id", "vec_id", "score"])
    return run


def search(index: DataFrame, queries: DataFrame, k: int, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` nearest indexed vectors found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A query's own id is never among its results. Ties go to smaller ids. Queries that
    can't be compared have no results; an empty index or query table gives an empty result.
    """
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    wanted = usable(queries, vec_id, embedding).dropDuplicates(["vec_id"]).select(
        F.size("vector").alias("size"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.array("vec_id").alias("ids"), "vector")
    together = index.unionByName(wanted, allowMissingColumns=True).withColumn("query", F.col("node").isNull())
    together = together.repartitionById(shards, F.col("shard")).sortWithinPartitions("size", "shard", "query", "node")
    found = together.mapInArrow(_finder(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
