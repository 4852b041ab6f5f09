"""Exact duplicates by sorting whole texts: equal texts become neighbours and are compared in full.

Splitters sampled from the texts deal them out in ranges. A range sorts its texts by the
same key and compares each with the one before it. The document id is the last part of the
key, so copies of one text are spread over as many ranges as their number fills, and only
the runs at the borders of ranges are joined afterwards. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from leadmill.llm.lineage import stored

# Sampled texts per range; ranges then differ little in size.
SAMPLES_PER_RANGE = 40
# Leading characters of a text that its place among the splitters depends on, before its digest.
PREFIX = 24


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _range_of(place: Column, splitters: list[str]) -> Column:
    """How many splitters are at most ``place``, found by a coarse and then a fine comparison."""
    if not splitters:
        return F.lit(0)
    step = max(1, round(len(splitters) ** 0.5))
    blocks = [splitters[i:i + step] for i in range(0, len(splitters), step)]
    block = F.size(F.filter(F.array(*map(F.lit, [b[0] for b in blocks])), lambda s: s <= place))
    fine = F.get(F.array(*[F.array(*map(F.lit, b)) for b in blocks]), block - 1)
    return F.when(block == 0, 0).otherwise((block - 1) * step + F.size(F.filter(fine, lambda s: s <= place)))


def _place(text: Column, digest: Column, doc_id: Column) -> Column:
    """A short key in whose order equal texts are together, and among them the ids ascend."""
    # Ids as 16 hexadecimal digits with the sign bit turned, so that text order is number order.
    number = F.lpad(F.hex(F.coalesce(doc_id.cast("long"), F.lit((1 << 63) - 1)).bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    return F.concat(F.rpad(F.substring(text, 1, PREFIX), PREFIX, " "), digest, number)


def group_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: its id, the id that stays, the number of equal texts, and whether it stays.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``. Null texts
    count as empty. The smallest id of equal texts stays; null ids come last. Where that id
    is repeated with the same text, one of its rows stays. Other columns of ``docs`` are
    not read. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("_raw"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The sample is chosen by id, so it is the same in every run, and it never grows beyond its expected size.
    share = min(1.0, SAMPLES_PER_RANGE * ranges / max(1, rows.count()))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("splitter")), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = sorted(r[0] for r in rows.where(chosen).select(normalised(F.col("_raw")).alias("t"), "doc_id")
                    .select(_place(F.col("t"), F.sha2("t", 256), F.col("doc_id"))).collect())
    splitters = sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []

    texts = rows.select("doc_id", normalised(F.col("_raw")).alias("_text"))
    texts = texts.withColumn("text_sha256", F.sha2("_text", 256))
    texts = texts.withColumn("_place", _place(F.col("_text"), F.col("text_sha256"), F.col("doc_id")))
    dealt = texts.withColumn("_range", _range_of(F.col("_place"), splitters)).repartitionById(len(splitters) + 1, F.col("_range"))
    neighbours = Window.partitionBy("_range").orderBy("_place")
    compared = (dealt.withColumn("_before", F.lag("_text").over(neighbours))
                .withColumn("_opens", ~F.col("_text").eqNullSafe(F.col("_before")))
                .withColumn("_run", F.sum(F.col("_opens").cast("long")).over(neighbours.rowsBetween(Window.unboundedPreceding, 0)))
                .select("doc_id", "text_sha256", "_range", "_run", "_opens"))
    run = Window.partitionBy("_range", "_run")
    compared = stored(compared.select("*", F.min("doc_id").over(run).alias("_first"), F.count("*").over(run).alias("_n"),
                                      (F.col("_run") == F.max("_run").over(Window.partitionBy("_range"))).alias("_last")))

    # Only a text at the border of a range can go on in the next one. There are two such runs for each range at most.
    borders = compared.where((F.col("_run") == 1) | F.col("_last")).groupBy("_range", "_run").agg(
        F.first("text_sha256").alias("_text"), F.first("_first").alias("_first"), F.first("_n").alias("_n"))
    same = Window.partitionBy("_text")
    borders = borders.select("_range", "_run", F.min("_first").over(same).alias("_all_first"), F.sum("_n").over(same).alias("_all_n"),
                             (F.col("_range") == F.min("_range").over(same)).alias("_leads"))
    return compared.join(F.broadcast(borders), ["_range", "_run"], "left").select(
        "doc_id", F.coalesce("_all_first", "_first").alias("keep_id"), F.coalesce("_all_n", "_n").alias("group_size"),
        (F.col("_opens") & F.coalesce("_leads", F.lit(True))).alias("kept"), "text_sha256")


def _row_key(doc_id: Column, digest: Column) -> Column:
    return F.concat_ws(" ", digest, doc_id.cast("long").cast("string"))


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text a row with a smaller id has; all columns stay.

    Rows repeated as a whole stay once. Rows with a null id are compared with each other
    by their text only.
    """
    kept = group_copies(docs, doc_id, text).where("kept").select(_row_key(F.col("doc_id"), F.col("text_sha256")).alias("_row_key"))
    marked = docs.withColumn("_row_key", _row_key(F.col(doc_id), F.sha2(normalised(F.col(text)), 256)))
    return marked.join(kept, "_row_key", "left_semi").dropDuplicates(["_row_key"]).drop("_row_key")
