"""Column expressions shared by the jobs."""

from cohortflow.functions.age import (
    AGE_GROUP_BOUNDS,
    AGE_GROUP_LABELS,
    age_group,
    age_years,
    group_rank,
)
from cohortflow.functions.means import rounded_mean, round_half_away

__all__ = [
    "AGE_GROUP_BOUNDS",
    "AGE_GROUP_LABELS",
    "age_group",
    "age_years",
    "group_rank",
    "rounded_mean",
    "round_half_away",
]
