"""Shards of equal size that keep linked documents together, by balanced label propagation.

Documents with the same text are linked. At first every document has a random shard. Then,
in each round, linked documents move to the shard that holds most of their group, as long
as that shard's quota lasts. No pairs of documents are made: a group votes by its bytes in
each shard. Documents of one group and first shard move together, so a group has at most as
many movable parts as there are shards, however many copies it holds.

Documents without links have no wish, so they fill what is left, the long ones first, and
make the sizes even. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from leadmill.llm.lineage import stored
from leadmill.llm.prefix import total_before

ROUNDS = 8
# Where nearly everything is linked, quotas exceed an even share by this much, or nothing could move.
SLACK = 1.1
# Documents above these multiples of the mean size are placed first, each time in the space that is then left.
SIZE_CLASSES = (16, 4, 1, 0)


def _rooms(placed: DataFrame, shards: int, quota: int) -> list[int]:
    """Bytes that each shard can still take, from rows of shard and size: one number for each shard."""
    used = dict(placed.where("shard IS NOT NULL").groupBy("shard").agg(F.sum("size")).collect())
    return [max(0, quota - used.get(s, 0)) for s in range(shards)]


def _element(values: list[int], at: Column) -> Column:
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), at)


def propagate(parts: DataFrame, shards: int, quota: int) -> DataFrame:
    """Let the parts of groups (columns group, start, shard, size, place) move to the shards of their neighbours."""
    for _ in range(ROUNDS):
        room = _rooms(parts, shards, quota)
        votes = parts.groupBy("group", "shard").agg(F.sum("size").alias("votes"))
        # Equal votes are decided by a hash, so that groups don't all choose the same shards.
        votes = votes.withColumn("liking", F.struct("votes", F.xxhash64("group", "shard").alias("lot"), F.col("shard").alias("to")))
        best = votes.where(_element(room, F.col("shard")) > 0).groupBy("group").agg(F.max("liking").alias("best"))
        wishes = parts.join(votes.select("group", "shard", "liking"), ["group", "shard"]).join(best, "group", "left")
        wishes = stored(wishes.select(*parts.columns, F.when(F.col("best") > F.col("liking"), F.col("best.to")).alias("to")))
        movers = total_before(wishes.where("to IS NOT NULL"), "to", "place", "size", "before")
        fits = F.col("before") + F.col("size") <= _element(room, F.col("to"))
        moved = movers.withColumn("moves", fits).withColumn("shard", F.when(fits, F.col("to")).otherwise(F.col("shard")))
        parts = stored(wishes.where("to IS NULL").withColumn("moves", F.lit(False)).select(*parts.columns, "moves")
                       .unionByName(moved.select(*parts.columns, "moves")))
        if parts.where("moves").isEmpty():
            return parts.drop("moves")
        parts = parts.drop("moves")
    return parts


def _release(docs: DataFrame, quota: int) -> DataFrame:
    """Take single documents out of shards that hold more than an even share."""
    linked = total_before(docs.where("shard IS NOT NULL"), "shard", "place", "size", "before")
    kept = F.when(F.col("before") + F.col("size") <= quota, F.col("shard"))
    return linked.withColumn("shard", kept).select(docs.columns).unionByName(docs.where("shard IS NULL"))


def _fill(docs: DataFrame, shards: int, share: int, above: int) -> DataFrame:
    """Place the documents without a shard that are larger than ``above`` in the shards' free space, in random order."""
    chosen = F.col("shard").isNull() & (F.col("size") > above)
    waiting = docs.where(chosen).withColumn("all", F.lit(0))
    room = _rooms(docs, shards, share)
    total, space = waiting.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0], sum(room)
    if not total:
        return docs
    # The free spaces form a line as long as the documents together; each goes where its middle lies.
    ends = [sum(room[:s + 1]) * total // space if space else (s + 1) * total // shards for s in range(shards)]
    middle = F.col("before") + F.floor(F.col("size") / 2)
    line = total_before(waiting, "all", "place", "size", "before")
    placed = line.withColumn("shard", F.size(F.filter(F.array(*[F.lit(e).cast("long") for e in ends[:-1]]), lambda end: end <= middle)))
    return docs.where(~chosen).unionByName(placed.select(docs.columns))


def assign(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the text's bytes and one more. The ``law`` is always ``bytes``: shards have
    nearly equal sizes. ``slot`` numbers the documents of a shard from 0. ``grown_shard`` is
    null, since a new shard changes the others. Null texts count as empty. Each row is placed
    by itself, also with a repeated or null id. Other columns are not read, and an empty table
    gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    # A hash is enough to link equal texts: a false link only puts two documents together.
    rows = stored(rows.select("doc_id", (F.octet_length("text") + 1).cast("long").alias("size"), F.crc32("text").alias("text_crc32"),
                              F.xxhash64("text").alias("group"), F.xxhash64("doc_id", "row").alias("place"))
                  .withColumn("start", F.pmod("place", F.lit(shards)).cast("int")))
    total, n = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    share = -(-total // shards)

    parts = rows.groupBy("group", "start").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    linked = parts.groupBy("group").agg(F.sum("n").alias("copies")).where("copies > 1")
    parts = stored(parts.join(linked, "group", "left_semi").select(
        "group", "start", F.col("start").alias("shard"), "size", F.xxhash64("group", "start", F.lit("part")).alias("place")))
    together = parts.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    parts = propagate(parts, shards, max(share, int(together / shards * SLACK)))

    placed = stored(rows.join(parts.select("group", "start", "shard"), ["group", "start"], "left")
                    .select("doc_id", "size", "text_crc32", "place", "shard"))
    placed = stored(_release(placed, share))
    for multiple in SIZE_CLASSES:
        placed = stored(_fill(placed, shards, share, multiple * total // max(1, n)))
    slots = total_before(placed.withColumn("one", F.lit(1)), "shard", "place", "one", "slot")
    return slots.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
