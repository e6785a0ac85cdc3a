"""Aggregation helpers: shares of a total and crosstabs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def percent_of(count: Column | str, total: Column) -> Column:
    """``count / total * 100`` as a double; null when the total is 0."""
    count = F.col(count) if isinstance(count, str) else count
    return (F.try_divide(count.cast("double"), total.cast("double")) * F.lit(100.0)).cast("double")


def crosstab_counts(df: DataFrame, group: str, column: str, cells: Mapping[str, str]) -> DataFrame:
    """One row per ``group`` value with a count per cell; an empty cell is 0.

    ``cells`` maps each output column to the ``column`` value it counts.
    """
    return df.groupBy(group).agg(
        *[F.count_if(F.col(column) == F.lit(value)).alias(name) for name, value in cells.items()]
    )
