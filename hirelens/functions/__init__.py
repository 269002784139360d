"""Column expressions shared by the jobs; all are Spark built-ins."""

from hirelens.functions.keys import legacy_surrogate_key, surrogate_key
from hirelens.functions.labels import (OTHER_ROLE, ROLE_RULES, TRACKED_ROLES, classify_role,
                                       normalize_label)
from hirelens.functions.numeric import haversine_miles, percent_half_up, width_bucket

__all__ = [
    "surrogate_key", "legacy_surrogate_key", "normalize_label", "classify_role",
    "ROLE_RULES", "TRACKED_ROLES", "OTHER_ROLE", "percent_half_up", "haversine_miles",
    "width_bucket",
]
