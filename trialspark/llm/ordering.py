"""Places in a sorted order, counted over all tasks at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialspark.session import ensure_checkpoint_dir


def numbered(rows: DataFrame, group: str, order: str) -> DataFrame:
    """``rows`` with ``place``, counted from 0 in each ``group`` by ``order``, and ``total``, the group's size.

    Nulls come first and form a group of their own; rows that tie keep either
    order.  All rows are sorted together and every task counts its own, so a
    group that holds most rows is spread like any other.  ``part``, ``at`` and
    ``tie`` are names that ``rows`` must not use.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    # Both tables are written: sorting samples the first, and a second run could cut the second at other rows.
    tied = rows.withColumn("tie", F.monotonically_increasing_id()).checkpoint()
    by = [group, order, "tie"]
    cut = tied.repartitionByRange(*by).sortWithinPartitions(*by).drop("tie")
    at = cut.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()).checkpoint()

    counts = at.groupBy(F.struct(group, "part").alias("piece"), F.struct(group).alias("whole")).agg(
        F.count("*").alias("n"), F.min("at").alias("first")
    )
    whole = Window.partitionBy("whole")
    before = F.sum("n").over(whole.orderBy("piece.part")) - F.col("n")
    starts = counts.select("piece", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("total"))
    placed = at.withColumn("piece", F.struct(group, "part")).join(starts, "piece")
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("piece", "part", "at", "shift")
