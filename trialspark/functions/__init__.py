"""Column and DataFrame helpers shared by reports: NOT IN, shares, top-k, crosstabs."""

from trialspark.functions.aggregates import crosstab_counts, percent_of
from trialspark.functions.predicates import not_in

__all__ = [
    "crosstab_counts",
    "not_in",
    "percent_of",
]
