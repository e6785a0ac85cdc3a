"""Keyed deduplication: keep one whole row per key.

The registry's curated layer keeps one row per registry number.  In Spark this
is ``row_number() == 1`` over a window partitioned by the key.  Spark plans the
filter as a window group limit: every map task first keeps only its best row
per key, so even a key holding a third of all rows sends at most one row per
input partition through the shuffle.  The surviving row is chosen by an explicit
order, so reruns and repartitioning pick the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__survivor_rank"


def survivor_sort(order_by: Sequence[str | Column]) -> list[Column]:
    """Ascending sort columns with nulls last; text compares by code point."""
    cols = []
    for item in order_by:
        cols.append(item if isinstance(item, Column) else F.col(item).asc_nulls_last())
    return cols


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str] = ("nct_number",),
    order_by: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Keep exactly one whole, unchanged row per distinct key.

    ``order_by`` decides the survivor (first row wins; plain names sort
    ascending with nulls last).  Without it, every non-key column in table
    order breaks ties, so the choice never depends on input order.  Null keys
    form one key of their own and give one row.
    """
    keys = list(keys)
    if order_by is None:
        order_by = [c for c in df.columns if c not in keys]
    window = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*survivor_sort(order_by))
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def dedupe_sample(
    df: DataFrame,
    n: int,
    keys: Sequence[str] = ("nct_number",),
    order_by: Sequence[str | Column] | None = None,
    sample_order: Sequence[str] | None = None,
) -> DataFrame:
    """Take ``n`` rows first and deduplicate only those: a quick trial run.

    The sample is the first ``n`` rows in ``sample_order`` (default: the key,
    then all columns), so the same input always gives the same sample.  The
    limit is the point of this operator: it previews curation on a small slice.
    """
    if sample_order is None:
        sample_order = list(keys) + [c for c in df.columns if c not in keys]
    sample = df.orderBy(*survivor_sort(sample_order)).limit(n)
    return dedupe_by_key(sample, keys, order_by)
