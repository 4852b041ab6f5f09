"""Pushed JSON lead payloads: parse, resolve aliases and defaults, read the budget.

Bodies are parsed once into a Variant, which keeps the JSON type of each value:
a field "falls back" when it is absent, null, '', false, 0, {} or [], exactly as a
truthiness test on a loaded JSON object would, and the budget keeps the
difference between the number 12, the string "12" and the boolean true.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from leadmill.functions import rules as R
from leadmill.functions.text import strip_ws

_WHOLE_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
_WHOLE_NUMBER_TEXT = r"^[+-]?[0-9]+(_[0-9]+)*$"

# Optional payload keys carried into the stored lead as given.
PASSTHROUGH_KEYS = ("status", "owner", "next_action", "notes", "tone", "due_date",
                    "attachment_name", "attachment_path", "attachment_type")


# Every payload key read by intake; each is extracted once as (type, text).
KEYS = ("source", "category", "city", "context", "lead_context", "budget", "source_url", "source_reference",
        "raw_source_text", "contact_info", "contact") + PASSTHROUGH_KEYS

# A key other than the budget with a number as its value.
_NUMBER_AS_TEXT = f'"({"|".join(k for k in KEYS if k != "budget")})"\\s*:\\s*-?[0-9]'


def _is_number(t: Column) -> Column:
    return t.isin(*_WHOLE_TYPES) | t.startswith("DECIMAL")


def _vtype(key: str) -> Column:
    return F.expr(f"schema_of_variant(try_variant_get(_v, '$.{key}', 'variant'))")


def _own_fields(body: Column) -> Column:
    """The text of a JSON object without its string values and without what nested objects and arrays hold."""
    bare = F.regexp_replace(body, r'("\w+"\s*+:)|"(?:[^"\\]|\\.)*+"', "$1")
    pieces = F.regexp_extract_all(bare, F.lit(r"[\[\]{}]|[^\[\]{}]+"), F.lit(0))
    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    step = lambda seen, piece: F.struct(
        (seen.depth + F.when(piece.isin("{", "["), 1).when(piece.isin("}", "]"), -1).otherwise(0)).alias("depth"),
        F.when((seen.depth == 1) & ~piece.isin("{", "[", "}", "]"), F.concat(seen.text, piece)).otherwise(seen.text).alias("text"))
    nested = F.regexp_count(bare, F.lit(r"[\[{]")) > 1
    return F.when(nested, F.aggregate(pieces, start, step).text).otherwise(bare)


def _as_double(text: Column) -> Column:
    """The number that a text holds, or NULL. Only texts that begin like one are read, since a failed reading is slow."""
    return F.when(text.rlike(r"(?i)^[\x00-\x20]*[-+]?([.0-9]|inf|nan)"), text.try_cast("double"))


def _extract(key: str) -> list[Column]:
    text = F.expr(f"try_variant_get(_v, '$.{key}', 'string')")
    if key == "budget":  # read as a value, not as text, where it is a number
        return [text.alias("_s_budget"), _vtype(key).alias("_t_budget")]
    # Numbers keep their JSON text (1.50, 1e3), which a variant doesn't hold: the last one written for the key, if it is of equal value.
    written = F.try_element_at(F.regexp_extract_all("_own", F.lit(f'"{key}"\\s*:\\s*(-?[0-9][-+0-9.eE]*)'), 1), F.lit(-1))
    return [F.when(_as_double(text).isNotNull() & (written.try_cast("double") == _as_double(text)), written).otherwise(text).alias(f"_s_{key}")]


def _truthy(key: str) -> Column:
    """The value is present and not null, '', false, a numeric zero or an empty object or array.

    The JSON type is looked up only when the text could be falsy ('false', a zero, '{}'),
    where it decides between the string and the other kinds.
    """
    s = F.col(f"_s_{key}")
    return (F.when(s.isNull() | (s == ""), False)
            .when(s.isin("false", "{}", "[]") | (_as_double(s) == 0), _vtype(key) == "STRING")
            .otherwise(True))


def field_or(keys: tuple[str, ...], default: Column | None) -> Column:
    """First truthy value of the keys as text, else the default (NULL if none given)."""
    expr = None
    for key in keys:
        cond, value = F.col(f"_ok_{key}"), F.col(f"_s_{key}")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(default if default is not None else F.lit(None).cast("string"))


def budget_value() -> Column:
    """Budget as a 64-bit whole number, NULL when it is not one (see module doc)."""
    t = F.col("_t_budget")
    text = strip_ws(F.col("_s_budget"))
    from_text = F.when(text.rlike(_WHOLE_NUMBER_TEXT), F.regexp_replace(text, "_", "").try_cast("bigint"))
    return (F.when(~F.col("_ok_budget"), F.lit(0).cast("bigint"))
            .when(t == "BOOLEAN", F.lit(1).cast("bigint"))
            .when(_is_number(t), F.expr("try_variant_get(_v, '$.budget', 'bigint')"))
            .when(t == "STRING", from_text)
            .otherwise(F.lit(None).cast("bigint")))


def channel_source(channel) -> Column:
    channel = F.col(channel) if isinstance(channel, str) else channel
    expr = None
    for name, source in R.CHANNEL_SOURCES:
        expr = F.when(channel == name, source) if expr is None else expr.when(channel == name, source)
    return expr.otherwise(R.DEFAULT_SOURCE)


def normalize_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload: ``is_object`` plus the normalized lead fields.

    Output columns: seq, received_at, channel, actor, is_object, source, category,
    city, context, budget, source_url, raw_source_text, contact_info and the
    pass-through keys prefixed ``in_`` (NULL when falsy).
    """
    base = ["seq", "received_at", "channel", "actor"]
    # As the element of an array, a body that goes on after its object isn't valid JSON or gives two.
    single = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1
    # Few bodies give a number where text is meant; only these are searched for how it was written.
    own = F.when(F.col("body").rlike(_NUMBER_AS_TEXT), _own_fields(F.col("body")))
    # What parses and begins with a brace is an object; the kind of anything else is looked up, which is slower.
    kind = F.when(F.col("body").startswith("{"), F.col("_v").isNotNull()).otherwise(F.expr("schema_of_variant(_v)").startswith("OBJECT"))
    parsed = payloads.select(*base, F.when(single, F.expr("try_parse_json(body)")).alias("_v"), own.alias("_own"), "body")
    typed = parsed.select(*base, "_v", F.coalesce(kind, F.lit(False)).alias("is_object"), *[c for k in KEYS for c in _extract(k)])
    flagged = typed.select(
        *base, "_v", "is_object", *[F.col(f"_s_{k}") for k in KEYS], F.col("_t_budget"),
        *[_truthy(k).alias(f"_ok_{k}") for k in KEYS])
    context = strip_ws(field_or(("context", "lead_context"), F.lit("")))
    out = flagged.select(
        *base, "is_object",
        strip_ws(field_or(("source",), channel_source("channel"))).alias("source"),
        strip_ws(field_or(("category",), F.lit(""))).alias("category"),
        strip_ws(field_or(("city",), F.lit(""))).alias("city"),
        context.alias("context"),
        budget_value().alias("budget"),
        strip_ws(field_or(("source_url", "source_reference"), F.lit(""))).alias("source_url"),
        F.coalesce(F.when(F.col("_ok_raw_source_text"), strip_ws(F.col("_s_raw_source_text"))), context)
        .alias("raw_source_text"),
        strip_ws(field_or(("contact_info", "contact"), F.lit(""))).alias("contact_info"),
        *[field_or((k,), None).alias(f"in_{k}") for k in PASSTHROUGH_KEYS],
    )
    return out


def validation_error(is_object="is_object", budget="budget", category="category",
                     city="city", context="context") -> Column:
    """First failing rule, NULL when the lead is valid."""
    obj = F.col(is_object) if isinstance(is_object, str) else is_object
    return (F.when(~obj, "Malformed payload")
            .when(F.col(budget).isNull(), "Budget must be a whole number")
            .when(F.col(category) == "", "Category is required")
            .when(F.col(city) == "", "City is required")
            .when(F.col(context) == "", "Lead context is required")
            .when(F.col(budget) < 0, "Budget cannot be negative"))


def text_budget(c) -> Column:
    """Budget from CSV text: '' -> 0; a trimmed whole number (underscores allowed) -> it; else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    text = strip_ws(c)
    return (F.when(c.isNull() | (c == ""), F.lit(0).cast("bigint"))
            .when(text.rlike(_WHOLE_NUMBER_TEXT),
                  F.regexp_replace(text, "_", "").try_cast("bigint"))
            .otherwise(F.lit(None).cast("bigint")))
