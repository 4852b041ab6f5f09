"""Uploaded lead CSV files stored as whole-file text: header check and records bound by name.

Each upload is parsed by Python's csv module inside the task that holds it (one file
per row, so a file is never split); the rest of the import is Spark.
"""

from __future__ import annotations

import csv
import io
import sys
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from leadmill.functions import rules as R
from leadmill.session import ship_package
from leadmill.sources.tables import spread

# Cells read from a record, by trimmed header name (absent columns give NULL).
RECORD_FIELDS = ("source", "category", "city", "context", "lead_context", "budget", "source_url",
                 "source_reference", "raw_source_text", "contact_info", "contact", "owner", "due_date", "notes",
                 "status", "next_action", "tone", "attachment_name", "attachment_path", "attachment_type")

PARSED_DDL = ("upload_id bigint, line_no int, header array<string>, "
              + ", ".join(f"{f} string" for f in RECORD_FIELDS))

HEADER_ERROR = "CSV must include source, category, city, context, budget columns."


def parse_csv_text(content: str) -> tuple[list[str], list[tuple[int, dict]]]:
    """(trimmed header, [(line_no, {name: cell})]); blank lines skipped, records counted from 2."""
    csv.field_size_limit(sys.maxsize)  # a cell may be as long as its file
    text = content[1:] if content.startswith("\ufeff") else content
    reader = csv.reader(io.StringIO(text, newline=""))
    header: list[str] | None = None
    records: list[tuple[int, dict]] = []
    line_no = 1
    for row in reader:
        if not row:
            continue
        if header is None:
            header = [name.strip() for name in row]
            continue
        line_no += 1
        cells = dict(zip(header, row + [""] * (len(header) - len(row))))
        records.append((line_no, cells))
    return header or [], records


# Records handed on at once, so that a batch of many files doesn't pile up in memory.
RECORDS_PER_BATCH = 5_000


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("upload_id", pa.int64()), ("line_no", pa.int32()), ("header", pa.list_(pa.string()))]
                       + [(f, pa.string()) for f in RECORD_FIELDS])
    rows: list[dict] = []
    for batch in batches:
        for upload_id, content in zip(batch.column("upload_id"), batch.column("content")):
            header, records = parse_csv_text(content.as_py() or "")
            rows.append({"upload_id": upload_id.as_py(), "line_no": 1, "header": header})
            for line_no, cells in records:
                rows.append({f: cells.get(f) for f in RECORD_FIELDS} | {"upload_id": upload_id.as_py(), "line_no": line_no})
                if len(rows) >= RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
    yield pa.RecordBatch.from_pylist(rows, schema)


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """One header row (line_no 1, ``header`` set) per upload plus one row per record."""
    ship_package(uploads.sparkSession)
    return spread(uploads.select("upload_id", "content"), "upload_id").mapInArrow(_parse_batches, PARSED_DDL)


def header_check(parsed: DataFrame) -> DataFrame:
    """upload_id, header, missing required columns, passes and the header error."""
    required = F.array(*[F.lit(c) for c in R.REQUIRED_CSV_COLUMNS])
    heads = parsed.where(F.col("line_no") == 1).select("upload_id", "header")
    missing = F.filter(required, lambda c: ~F.array_contains(F.col("header"), c))
    return (heads.withColumn("missing", missing)
            .withColumn("passes", F.size("missing") == 0)
            .withColumn("error", F.when(~F.col("passes"), F.lit(HEADER_ERROR))))
