"""Chat lines with linked tool calls: each call with its result, in an order that respects what calls need.

Calls and results meet in a hash join on conversation and call id. Calls may need results of
other calls; levels of calls whose needs are met are settled one after the other, for all
conversations at once. Arguments are checked against the tools' JSON schemas, and every
line is written as canonical JSON.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from leadmill.llm.lineage import stored

_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "number": (int, float), "integer": int}
LINE = "conv_id long, turn long, level int, call_id string, part int, message string, problem string"


def canonical(value) -> str:
    """JSON with sorted keys and no spaces; characters stay as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def fault(value, schema: dict, at: str = "arguments") -> str | None:
    """The first way in which a value breaks a schema.

    Knows ``type``, ``enum``, ``minimum``, ``maximum``, ``properties``, ``required``,
    ``additionalProperties`` (as a flag) and ``items``.
    """
    kind = schema.get("type")
    if kind and (not isinstance(value, _TYPES[kind]) or isinstance(value, bool) and kind in ("number", "integer")):
        return f"{at} is not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is not an allowed value"
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{at} is out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name} is missing"
        for name in sorted(value):
            if name not in known and not schema.get("additionalProperties", True):
                return f"{at}.{name} is unknown"
            if found := fault(value[name], known.get(name, {}), f"{at}.{name}"):
                return found
    if isinstance(value, list) and "items" in schema:
        return next((f for i, v in enumerate(value) if (f := fault(v, schema["items"], f"{at}[{i}]"))), None)
    return None


def call_message(call_id: str, name: str | None, arguments: str | None, schemas: dict[str, dict]) -> tuple[str | None, str | None]:
    """The line of a call, or what is wrong with it."""
    if name not in schemas:
        return None, "unknown tool"
    try:
        value = json.loads(arguments or "")
        message = canonical({"role": "assistant", "tool_calls": [{"id": call_id, "name": name, "arguments": value}]})
    except (ValueError, RecursionError):
        return None, "arguments are not JSON"
    problem = fault(value, schemas[name])
    return (None, problem) if problem else (message, None)


def levels(calls: DataFrame) -> DataFrame:
    """``level`` of each call: 0 without needs, else one above the highest call that it needs.

    Calls that need each other in a circle, or a call that doesn't exist, have no row.
    """
    key = ["conv_id", "call_id"]
    needs = stored(calls.select(*key, F.explode(F.array_distinct("needs")).alias("need")))
    settled = new = stored(calls.where("needs is null or size(needs) = 0").select(*key, F.lit(0).alias("level")))
    level = 0
    while not new.isEmpty():
        level += 1
        open_ = stored(needs.join(new.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"], "left_anti"))
        new = stored(needs.select(*key).distinct().join(open_, key, "left_anti").withColumn("level", F.lit(level)))
        settled, needs = settled.union(new), open_
    return settled


def chat_lines(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Every message, call and result as a line of its conversation.

    ``messages`` has conv_id, turn, role, text; ``calls`` conv_id, turn, call_id, name,
    arguments (JSON text), needs (call ids); ``results`` conv_id, call_id, content.
    Returned are conv_id, turn, level, call_id, part, ``message`` (JSON) and ``problem``.
    In the order of these columns, with messages of a turn before its calls, every result
    follows its call and precedes the calls that need it, if those are of the same or a
    later turn. Lines with a problem have no message: an id that is null, a tool that isn't
    in ``schemas``, arguments that break its schema, a need that can't be met, a call
    without a result, and a result without a call.
    Calls, or results, that share an id in a conversation count as one, the smallest.
    Repeated messages stay, null texts are empty, and empty tables add nothing.
    """
    key = ["conv_id", "call_id"]
    plain = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.lit(-1).alias("level"), F.lit(None).cast("string").alias("call_id"),
                            F.lit("message").alias("kind"), F.col("role").alias("name"), F.coalesce("text", F.lit("")).alias("body"), F.lit(None).cast("string").alias("result"))
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    asked = calls.select(F.col("conv_id").cast("long"), F.col("call_id").cast("string"), F.struct(
        F.col("turn").cast("long").alias("turn"), "name", F.col("arguments").alias("body"), F.array_sort(F.array_compact("needs")).alias("needs")).alias("call"))
    given = results.select(F.col("conv_id").cast("long"), F.col("call_id").cast("string"), F.coalesce("content", F.lit("")).alias("result"))
    unique = stored(asked.where(named).groupBy(key).agg(F.min("call").alias("call")).select(*key, "call.*"))
    linked = unique.join(given.where(named).groupBy(key).agg(F.min("result").alias("result")), key, "full")
    linked = linked.join(levels(unique), key, "left").withColumn(
        "kind", F.when(F.col("body").isNull() & F.col("name").isNull() & F.col("turn").isNull(), "result").otherwise("call"))
    nameless = asked.where(~named).select(*key, "call.*").withColumn("kind", F.lit("nameless call")).unionByName(
        given.where(~named).withColumn("kind", F.lit("nameless result")), allowMissingColumns=True)
    columns = ["conv_id", "turn", "level", "call_id", "kind", "name", "body", "result"]
    rows = plain.unionByName(linked.select(columns)).unionByName(nameless.withColumn("level", F.lit(None).cast("int")).select(columns))

    def lines(kind, level, call_id, name, body, result) -> Iterator[tuple[int, str | None, str | None]]:
        if kind == "message":
            yield 0, canonical({"role": name, "content": body}), None
        elif kind.startswith("nameless"):
            yield int(kind.endswith("result")), None, "no identifier"
        elif kind == "result":
            yield 1, None, "no call"
        else:
            message, problem = call_message(call_id, name, body, schemas)
            problem = problem or ("needs can't be met" if level is None else "no result" if result is None else None)
            yield 0, None if problem else message, problem
            if result is not None:
                yield 1, None if problem else canonical({"role": "tool", "tool_call_id": call_id, "content": result}), problem and "its call has a problem"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("level", pa.int32()), ("call_id", pa.string()), ("part", pa.int32()),
                            ("message", pa.string()), ("problem", pa.string())])
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                out = [(r["conv_id"], r["turn"], r["level"], r["call_id"], *line) for r in batch.slice(at, 1000).to_pylist()
                       for line in lines(*(r[c] for c in ("kind", "level", "call_id", "name", "body", "result")))]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return rows.mapInArrow(run, LINE)
