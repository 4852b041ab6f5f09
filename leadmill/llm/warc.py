"""WARC archives of web pages: write them, index them, and read chosen records by byte range.

Archives are WARC 1.1 files with each record as a gzip member of its own; plain ones can be
read too. The index holds the place, URL and digest of every record, so that a selection is
read by a few large, sorted byte ranges instead of whole archives. Tasks write and read
archives with ``pyarrow.fs``, which covers shared folders, HDFS and object stores.
"""

from __future__ import annotations

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from leadmill.llm.lineage import stored

# Payloads below this many bytes are stored each time.
SHARED_FROM_BYTES = 1000
# Ranges closer together than this are read at once, up to a bound that one task can hold.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
CHUNK_BYTES = 1 << 20
# A task starts another archive beyond this size.
ARCHIVE_BYTES = 1 << 30
GZIP = b"\x1f\x8b"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = ("archive string, offset long, length long, record_id string, record_type string, url string, "
                "digest string, refers_to string")
RECORD_SCHEMA = "record_id string, record_type string, url string, digest string, refers_to string, payload_bytes long, payload binary"


def _header(name: str, value: Column) -> Column:
    """One header line, nothing for a null. Line breaks in a value would end it, so they are escaped."""
    clean = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def _record_name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _zipped(pages: DataFrame) -> DataFrame:
    """The column ``record`` as a gzip member, in columns of binary data."""
    schema = StructType([f for f in pages.schema.fields if f.name != "record"] + [StructField("record", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                kept = [(n, c) for n, c in zip(part.schema.names, part.columns) if n != "record"]
                records = part.column("record").cast(pa.binary())
                yield pa.RecordBatch.from_arrays([c for _, c in kept] + [pa.array([gzip.compress(r.as_py(), 5, mtime=0) for r in records], pa.binary())],
                                                 [n for n, _ in kept] + ["record"])

    return pages.mapInArrow(run, schema)


def _filed(members: DataFrame, folder: str) -> DataFrame:
    """Write gzip members (the only column) one after another into new archives: a row for each archive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pyarrow.fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        waiting = (r.as_py() for batch in batches for r in batch.column(0))
        for member in waiting:
            name = f"records-{uuid.uuid4().hex}.warc.gz"
            with system.open_output_stream(f"{root}/{name}", compression=None) as f:
                f.write(member)
                while f.tell() < ARCHIVE_BYTES and (member := next(waiting, None)) is not None:
                    f.write(member)
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})

    return members.mapInArrow(run, "archive string")


def write(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one record per row into new archives under ``folder``, a URI or absolute path; the result lists them.

    Of rows with equal payloads of at least ``SHARED_FROM_BYTES`` bytes, the one with the
    largest id holds the payload and the others are revisits that refer to it. A null
    payload is empty, a null URL is left out. Repeated rows are written each; rows that
    share the largest id all hold the payload. Other columns are not read.

    The list is also stored in ``folder``, which must not have one yet. An executor that was
    lost while it wrote may leave an archive that isn't listed; its records are in others.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    rows = rows.withColumn("bytes", F.octet_length("html")).withColumn("same", F.sha2("html", 256)).withColumn("digest", F.sha1("html"))
    # Stored first, so that the join below splits a payload that very many pages share.
    holders = stored(rows.where(F.col("bytes") >= SHARED_FROM_BYTES).groupBy("same").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
                     .where("n > 1").drop("n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit("\r\n\r\n"))

    def record(kind: str, refers: Column, block: Column) -> Column:
        return F.concat(
            F.lit("WARC/1.1\r\n"), _header("WARC-Type", F.lit(kind)), _header("WARC-Record-ID", _record_name(F.col("page_id"))),
            _header("WARC-Date", F.lit("2000-01-01T00:00:00Z")), _header("WARC-Target-URI", F.col("url")),
            _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))), refers,
            F.lit("Content-Type: application/http; msgtype=response\r\n"), _header("Content-Length", F.octet_length(block)),
            F.lit("\r\n"), block, F.lit("\r\n\r\n"))

    # Zipped before the join, so that little is shuffled.
    responses = _zipped(rows.withColumn("record", record("response", F.lit(""), F.concat(http, F.col("html")))).drop("html"))
    rows = responses.join(holders, "same", "left")
    again = F.coalesce(F.col("holder") != F.col("page_id"), F.col("holder").isNotNull())
    refers = F.concat(_header("WARC-Profile", F.lit(IDENTICAL)), _header("WARC-Refers-To", _record_name(F.col("holder"))))
    revisits = _zipped(rows.where(again).select(record("revisit", refers, http).alias("record")))
    listed = f"{folder}/archives"
    _filed(rows.where(~again).select("record").unionByName(revisits), folder).write.parquet(listed)
    return pages.sparkSession.read.parquet(listed)


def parse_headers(lines: bytes) -> dict[str, str]:
    """Header names in lower case with their values; the version line has none."""
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _describe(headers: dict[str, str]) -> dict:
    return {"record_id": headers.get("warc-record-id"), "record_type": headers.get("warc-type"), "url": headers.get("warc-target-uri"),
            "digest": headers.get("warc-payload-digest"), "refers_to": headers.get("warc-refers-to")}


def _members(f: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Place, length and first lines of each gzip member of a file."""
    start, head, decoder, data = 0, b"", zlib.decompressobj(31), b""
    while data := data or f.read(CHUNK_BYTES):
        out = decoder.decompress(data, CHUNK_BYTES)
        if b"\r\n\r\n" not in head:
            head += out
        data = decoder.unused_data if decoder.eof else decoder.unconsumed_tail
        if decoder.eof:
            end = f.tell() - len(data)
            yield start, end - start, head
            start, head, decoder = end, b"", zlib.decompressobj(31)


def _plain_records(f: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """The same for the records of an archive that isn't zipped."""
    offset = 0
    with io.BufferedReader(f, CHUNK_BYTES) as lines:
        while first := lines.readline():
            head = [first]
            while (line := lines.readline()) not in (b"\r\n", b""):
                head.append(line)
            length = sum(map(len, head)) + 2 + int(parse_headers(b"".join(head))["content-length"])
            yield offset, length, b"".join(head) + b"\r\n"
            offset += length + 4
            lines.seek(offset)


def records_of(archive: str) -> Iterator[dict]:
    """Place and headers of each record of one archive, read front to back without its contents in memory.

    A zipped archive has a gzip member for each record, as the format asks.
    """
    system, path = pyarrow.fs.FileSystem.from_uri(archive)
    with system.open_input_file(path) as f:
        zipped = f.read(2) == GZIP
        f.seek(0)
        for offset, length, head in (_members if zipped else _plain_records)(f):
            headers = parse_headers(head.partition(b"\r\n\r\n")[0])
            yield {"archive": archive, "offset": offset, "length": length, **_describe(headers)}


def archives_in(spark: SparkSession, folder: str) -> DataFrame:
    """The archives of a folder that other software filled."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.warc*").load(folder).where("length > 0").select(F.col("path").alias("archive"))


def index(archives: DataFrame) -> DataFrame:
    """One row per record of all listed archives: where it is, its URL, digest, type and ids."""
    schema = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]
                       + [(n, pa.string()) for n in ("record_id", "record_type", "url", "digest", "refers_to")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                records = records_of(archive)
                while rows := list(islice(records, 5000)):
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("archive").repartition(files).mapInArrow(run, INDEX_SCHEMA)


def coalesced(places: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """Join neighbouring (offset, length) ranges: yields (offset, length, number of ranges)."""
    start = end = count = 0
    for offset, length in places:
        if count and offset - end <= GAP_BYTES and offset + length - start <= READ_BYTES:
            end, count = max(end, offset + length), count + 1
        else:
            if count:
                yield start, end - start, count
            start, end, count = offset, offset + length, 1
    if count:
        yield start, end - start, count


def read(chosen: DataFrame) -> DataFrame:
    """The records that rows of an index name, with their payloads (null for revisits).

    ``payload_bytes`` is the size of the full payload, for revisits as their HTTP headers
    tell it. An empty selection gives an empty result.
    """
    schema = pa.schema([(n, pa.string()) for n in ("record_id", "record_type", "url", "digest", "refers_to")]
                       + [("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def opened(content: bytes) -> dict:
        content = gzip.decompress(content) if content[:2] == GZIP else content
        head, _, block = content.partition(b"\r\n\r\n")
        headers = parse_headers(head)
        http, _, payload = block[:int(headers["content-length"])].partition(b"\r\n\r\n")
        row = _describe(headers)
        if row["record_type"] == "revisit":
            return row | {"payload_bytes": int(parse_headers(http)["content-length"]), "payload": None}
        return row | {"payload_bytes": len(payload), "payload": payload}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            archives, offsets, lengths = (batch.column(i).to_pylist() for i in range(3))
            at = 0
            while at < len(archives):
                to = next((i for i in range(at, len(archives)) if archives[i] != archives[at]), len(archives))
                system, path = pyarrow.fs.FileSystem.from_uri(archives[at])
                with system.open_input_file(path) as f:
                    for start, size, count in coalesced(zip(offsets[at:to], lengths[at:to])):
                        content = f.read_at(size, start)
                        yield pa.RecordBatch.from_pylist(
                            [opened(content[o - start:o - start + n]) for o, n in zip(offsets[at:at + count], lengths[at:at + count])], schema)
                        at += count

    tasks = int(chosen.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = chosen.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
    return places.sortWithinPartitions("archive", "offset").mapInArrow(run, RECORD_SCHEMA)
