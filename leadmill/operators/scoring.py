"""Lead scoring: text signals, best client, priority, match score, reasons and explanation."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from leadmill.functions import text as T
from leadmill.operators.matching import best_client

NO_MATCH_REASON = "No active client profile passed the minimum match threshold."
CLOSEST_FIT_REASON = "Client profile is the closest available fit."


def with_text_signals(df: DataFrame, context: str = "context") -> DataFrame:
    """Add urgency, urgency_label, detected_intent and spam_probability read from the context."""
    return (df.withColumn("urgency", T.urgency_score(context))
            .withColumn("urgency_label", T.urgency_label("urgency"))
            .withColumn("detected_intent", T.detect_intent(context))
            .withColumn("spam_probability", T.spam_probability(context)))


def reasons_column() -> F.Column:
    """Ordered explanation of the chosen match, from the rule hits of that client."""
    listed = F.array_compact(F.array(
        F.when(F.col("hit_category"), F.concat(F.lit("Service category aligns with "),
                                               F.col("matched_client_name"), F.lit("."))),
        F.when(F.col("hit_city"), F.concat(F.col("city"), F.lit(" is inside the target geography."))),
        F.when(F.col("hit_budget"), F.concat(F.lit("Estimated value $"), T.thousands("budget"),
                                             F.lit(" fits the qualification range."))),
        F.when(F.col("hit_keywords"), F.lit("Opportunity text contains preferred keywords.")),
        F.when(~F.col("hit_negative"), F.lit("No negative keywords were detected.")),
    ))
    return (F.when(F.col("matched_client_id").isNull(), F.array(F.lit(NO_MATCH_REASON)))
            .when(F.size(listed) == 0, F.array(F.lit(CLOSEST_FIT_REASON)))
            .otherwise(listed))


def score_leads(leads: DataFrame, active: DataFrame, key: str = "seq") -> DataFrame:
    """Score leads (key, category, city, context, budget, ... pass through) against active profiles.

    Adds urgency, urgency_label, detected_intent, spam_probability, matched_client_id,
    matched_client_name, client_fit, match_score, priority, workflow_state,
    match_reasons (array) and explanation.
    """
    scored = best_client(with_text_signals(leads), active, key)
    scored = (scored
              .withColumn("match_score", (F.col("client_fit") * 10).cast("int"))
              .withColumn("priority", T.classify_priority("urgency", "client_fit"))
              .withColumn("workflow_state", F.when(F.col("match_score") >= 50, "Ready for approval")
                          .otherwise("Needs qualification"))
              .withColumn("match_reasons", reasons_column())
              .withColumn("explanation", F.concat(
                  F.col("priority"), F.lit(" intent: "), F.col("detected_intent"),
                  F.lit("; urgency "), F.col("urgency"), F.lit("/10, client fit "), F.col("client_fit"),
                  F.lit("/10, match "), F.col("match_score"), F.lit("%, category "), F.col("category"),
                  F.lit(", market "), F.col("city"), F.lit(", estimated value $"), T.thousands("budget"),
                  F.lit(".")))
              .drop("hit_category", "hit_city", "hit_budget", "hit_keywords", "hit_negative"))
    return scored
