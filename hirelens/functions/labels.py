"""Label normalization and job-role classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered role rules: the first label whose substrings occur in the lower-cased
# job title wins.  Titles matching none are 'Other'.
ROLE_RULES = (
    ("Analytics Engineer", ("analytics engineer",)),
    ("Data Engineer", ("data engineer", "data & ai engineer")),
    ("BI Engineer", ("business intelligence engineer", "bi engineer")),
)
OTHER_ROLE = "Other"
# The roles the analyses report on, in report column order.
TRACKED_ROLES = ("Data Engineer", "Analytics Engineer", "BI Engineer")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_label(col: Column | str, default: str = "Unknown") -> Column:
    """NULL becomes ``default``; then Unicode upper case; then surrounding
    U+0020 spaces are removed (tabs and inner spaces stay)."""
    return F.trim(F.upper(F.coalesce(_c(col), F.lit(default))))


def classify_role(col: Column | str, rules=ROLE_RULES, default: str = OTHER_ROLE) -> Column:
    """First matching rule's label on the lower-cased title; NULL is ``default``."""
    lowered = F.lower(_c(col))
    expr = None
    for label, needles in rules:
        cond = None
        for needle in needles:
            hit = lowered.contains(needle)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)
