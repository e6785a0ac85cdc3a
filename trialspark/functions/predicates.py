"""Predicates with SQL null semantics.

``x NOT IN (subquery)`` is true only when ``x`` is non-null and differs from
every value, and no value is null; when the subquery is empty it is true for
every row, null ``x`` included.  Spark can plan ``NOT IN`` only as a broadcast
(null-aware) anti join or, for a large subquery, a nested-loop join.  Here it is
a plain anti join, which Spark shuffles or broadcasts by measured size, guarded
by two scalar subqueries over the distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_VALUE = "__not_in_value"


def not_in(df: DataFrame, column: str, values: DataFrame, values_column: str | None = None) -> DataFrame:
    """Rows of ``df`` where ``column NOT IN (values)`` holds, with SQL semantics."""
    values_column = values_column or values.columns[0]
    distinct = values.select(F.col(values_column).alias(_VALUE)).distinct()
    value_count = distinct.select(F.count(F.lit(1))).scalar()
    null_count = distinct.select(F.count_if(F.col(_VALUE).isNull())).scalar()
    kept = df.join(
        distinct.where(F.col(_VALUE).isNotNull()),
        df[column] == F.col(_VALUE),
        "left_anti",
    )
    return kept.where((null_count == 0) & (F.col(column).isNotNull() | (value_count == 0)))
