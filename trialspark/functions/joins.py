"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLITS = 16


def join_hot_keys(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner", splits: int = SPLITS, deal_by: Sequence[str] | None = None
) -> DataFrame:
    """``rows`` joined with ``lookup`` on ``key``, the rows of each key dealt over up to ``splits`` tasks.

    ``lookup`` should hold few rows per key, since each is repeated ``splits``
    times.  Spark's size estimate leaves the repeats out; give a ``lookup`` that
    grows with the data the hint ``merge``, or it may be broadcast.  Adaptive
    execution splits a hot key only where both sides are shuffled for the join
    alone; this works after any plan.  ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.  The split depends only on a row and its
    partition, so a task that runs again deals its rows alike.
    It is taken from all columns, or from those of ``deal_by``: for wide rows name
    a short one that tells them apart, as the others can then be pruned.
    """
    dealt = rows.withColumn("_split", F.pmod(F.xxhash64(F.spark_partition_id(), *(deal_by or rows.columns)), F.lit(splits)))
    repeated = lookup.withColumn("_split", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(splits - 1).cast("long"))))
    return dealt.join(repeated, [key, "_split"], how).drop("_split")
