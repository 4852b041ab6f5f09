"""The lead rules as functions for SQL users: ``SELECT urgency_score(context) FROM leads``.

Each is defined by the same column expression that the jobs use, so it runs inside the JVM
and is optimized together with the query around it.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession, functions as F

from leadmill.functions import text as T


def rules() -> dict[str, tuple[dict[str, str], Column]]:
    """Every function: its parameters with their types, and the rule over columns of these names."""
    context = {"context": "string"}
    return {
        "urgency_score": (context, T.urgency_score("context")),
        "urgency_label": ({"urgency": "int"}, T.urgency_label("urgency")),
        "detect_intent": (context, T.detect_intent("context")),
        "spam_probability": (context, T.spam_probability("context")),
        "classify_priority": ({"urgency": "int", "client_fit": "int"}, T.classify_priority("urgency", "client_fit")),
        "infer_category": (context, T.infer_category("context")),
        "infer_city": (context, T.infer_city("context")),
        "review_sentiment": ({"rating": "int", "review": "string"}, T.review_sentiment("rating", "review")),
    }


def register_rules(spark: SparkSession) -> list[str]:
    """Register all rules in this session; returns their names."""
    for name, (parameters, rule) in rules().items():
        row = spark.range(1).select(*[F.lit(None).cast(kind).alias(p) for p, kind in parameters.items()])
        applied = row.select(rule.alias("result"))
        body = applied._jdf.queryExecution().analyzed().expressions().head().child().sql()
        arguments = ", ".join(f"{p} {kind}" for p, kind in parameters.items())
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({arguments}) RETURNS {applied.schema['result'].dataType.simpleString()} RETURN {body}")
    return list(rules())
