"""Default keyword rules for work signals.

Signal types and their keywords, in rank order: the position of a keyword in
this listing (1 to 56) is its ``rule_rank``, and both orders decide results.
A keyword matches as a plain substring of the lower-cased text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("wins", ("closed won", "deal signed", "contract executed", "deployment complete", "go-live",
              "successful", "approved", "accepted")),
    ("losses", ("closed lost", "lost to", "churned", "cancelled", "declined", "chose competitor",
                "went with")),
    ("escalations", ("escalat", "blocked", "urgent", "critical", "sev1", "sev2",
                     "management attention", "at risk", "delayed")),
    ("compete", ("aws", "gcp", "google cloud", "databricks", "snowflake", "competitor", "competitive",
                 "bedrock", "sagemaker", "vertex")),
    ("products", ("feature request", "product feedback", "roadmap", "gap", "capability", "limitation",
                  "improvement")),
    ("ip", ("open source", "patent", "reference architecture", "published", "blog post", "whitepaper",
            "presentation", "demo")),
    ("people", ("hired", "promoted", "onboarded", "left the team", "collaboration", "mentoring",
                "training")),
)

# Signal types in report order; "others" has no keywords.
SIGNAL_TYPES: tuple[str, ...] = ("wins", "losses", "escalations", "compete", "products", "ip",
                                 "people", "others")


def ranked_rules(rules=DEFAULT_RULES) -> list[tuple[int, str, str]]:
    """(rule_rank, type, keyword) in rank order, ranks from 1."""
    flat = [(t, k) for t, keywords in rules for k in keywords]
    return [(i + 1, t, k.lower()) for i, (t, k) in enumerate(flat)]


def rules_column(rules=DEFAULT_RULES) -> Column:
    """The rules as a literal array of structs (rule_rank, type, keyword), rank order."""
    return F.array(*[
        F.struct(F.lit(rank).alias("rule_rank"), F.lit(kind).alias("type"), F.lit(kw).alias("keyword"))
        for rank, kind, kw in ranked_rules(rules)])


def type_rank(col: Column) -> Column:
    """1..8 for the signal types in report order, NULL for anything else."""
    expr = F.when(F.lit(False), F.lit(None))
    for i, name in enumerate(SIGNAL_TYPES):
        expr = expr.when(col == name, F.lit(i + 1))
    return expr.cast("int")
