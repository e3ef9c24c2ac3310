"""DataFrame -> DataFrame building blocks."""

from blotter.operators.union import union_by_name
from blotter.operators.joins import (
    JOIN_STRATEGIES,
    bounded_broadcast,
    lookup_join,
)
from blotter.operators.ranking import (
    extremes,
    preview,
    top_n_overall,
    top_n_per_group,
)
from blotter.operators.profile import approx_distinct, column_profile, distinct_count_with_null

__all__ = [
    "union_by_name", "JOIN_STRATEGIES", "bounded_broadcast", "lookup_join",
    "extremes", "preview", "top_n_overall", "top_n_per_group",
    "approx_distinct", "column_profile", "distinct_count_with_null",
]
