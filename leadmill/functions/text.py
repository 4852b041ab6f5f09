"""Column expressions for the lead rules. All run inside the JVM (no Python UDFs)."""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column, functions as F

from leadmill.functions import rules as R


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim Unicode white space at both ends, as Python's str.strip() does."""
    return F.btrim(col(c), F.lit(R.WHITESPACE))


def rstrip_ws(c) -> Column:
    return F.rtrim(col(c), F.lit(R.WHITESPACE))


def is_blank(c) -> Column:
    return strip_ws(c) == F.lit("")


def contains_any(lowered, terms: Iterable[str]) -> Column:
    """True when the lower-cased text contains any of the fixed terms (ORed, codegen friendly)."""
    lowered = col(lowered)
    return reduce(lambda a, b: a | b, [lowered.contains(t) for t in terms])


def urgency_score(context) -> Column:
    lowered = F.lower(col(context))
    score = (F.lit(R.URGENCY_BASE)
             + F.when(contains_any(lowered, R.URGENT_TERMS), R.URGENT_POINTS).otherwise(0)
             + F.when(contains_any(lowered, R.NEED_TERMS), R.NEED_POINTS).otherwise(0))
    return F.least(score, F.lit(R.URGENCY_CAP)).cast("int")


def urgency_label(score) -> Column:
    score = col(score)
    return (F.when(score >= R.URGENCY_LABEL_HIGH, "High")
            .when(score >= R.URGENCY_LABEL_MEDIUM, "Medium").otherwise("Low"))


def detect_intent(context) -> Column:
    lowered = F.lower(col(context))
    return (F.when(contains_any(lowered, R.QUOTE_TERMS), "Quote request")
            .when(contains_any(lowered, R.URGENT_TERMS), "Urgent service need")
            .when(contains_any(lowered, R.BUYING_TERMS), "Active buying research")
            .otherwise("Needs qualification"))


def spam_probability(context) -> Column:
    lowered = F.lower(col(context))
    hits = reduce(lambda a, b: a + b, [lowered.contains(t).cast("int") for t in R.SPAM_TERMS])
    return F.least(hits * R.SPAM_POINTS, F.lit(R.SPAM_CAP)).cast("int")


def classify_priority(urgency, fit) -> Column:
    total = col(urgency) + col(fit)
    return (F.when(total >= R.PRIORITY_HIGH, "High")
            .when(total >= R.PRIORITY_MEDIUM, "Medium").otherwise("Low"))


def infer_category(text) -> Column:
    lowered = F.lower(col(text))
    expr = None
    for category, terms in R.CATEGORY_RULES:
        cond = contains_any(lowered, terms)
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return expr.otherwise(R.DEFAULT_CATEGORY)


def infer_city(text) -> Column:
    lowered = F.lower(col(text))
    return F.coalesce(*[F.when(lowered.contains(c.lower()), F.lit(c)) for c in R.KNOWN_CITIES],
                      F.lit(R.DEFAULT_CITY))


def infer_value(text, pattern: str = R.AMOUNT_PATTERN) -> Column:
    """Largest money amount in the text (commas removed), else the default amount."""
    found = F.regexp_extract_all(col(text), F.lit(pattern), 1)
    amounts = F.transform(found, lambda s: F.regexp_replace(s, ",", "").cast("bigint"))
    return F.coalesce(F.array_max(amounts), F.lit(R.DEFAULT_AMOUNT).cast("bigint"))


def thousands(n) -> Column:
    """Whole number with comma thousands separators, like Python's f'{n:,}'."""
    return F.format_number(col(n).cast("bigint"), 0)


def outreach_tone(tone) -> Column:
    tone = col(tone)
    names = [name for name, _ in R.OUTREACH_TEMPLATES]
    return F.when(tone.isin(*names), tone).otherwise(F.lit(R.DEFAULT_TONE))


def outreach_draft(category, city, tone) -> Column:
    """Fill the template of the (already resolved) tone with lower-cased category and city."""
    tone, cat, city = col(tone), F.lower(col(category)), col(city)
    expr = None
    for name, template in R.OUTREACH_TEMPLATES:
        pieces = template.split("{category}")
        left, right = pieces[0], pieces[1]
        r1, r2 = right.split("{city}")
        filled = F.concat(F.lit(left), cat, F.lit(r1), city, F.lit(r2))
        expr = F.when(tone == name, filled) if expr is None else expr.when(tone == name, filled)
    return expr


def review_sentiment(rating, text) -> Column:
    rating, lowered = col(rating), F.lower(col(text))
    return (F.when((rating <= 2) | contains_any(lowered, R.NEGATIVE_REVIEW_TERMS), "negative")
            .when(rating == 3, "neutral").otherwise("positive"))


def review_reply(sentiment) -> Column:
    sentiment = col(sentiment)
    expr = None
    for name, text in R.REVIEW_REPLIES:
        expr = F.when(sentiment == name, text) if expr is None else expr.when(sentiment == name, text)
    return expr


def split_terms(c) -> Column:
    """Split a term list at commas, semicolons and newlines; trim, lower-case, drop empties."""
    parts = F.split(F.coalesce(col(c), F.lit("")), r"[,;\n]")
    cleaned = F.transform(parts, lambda p: F.lower(strip_ws(p)))
    return F.filter(cleaned, lambda p: p != "")


def null_as_empty(c) -> Column:
    return F.coalesce(col(c), F.lit(""))
