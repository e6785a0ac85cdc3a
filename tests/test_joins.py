"""Joins of tables in which one key holds most of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trialspark.functions.joins import join_hot_keys


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_a_join_with_a_hot_key_equals_the_plain_join(spark, how):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.col("id") % 50).alias("k"), "id")
    lookup = spark.createDataFrame([(0, "a"), (3, "b"), (77, "c"), (None, "d")], "k long, name string")
    expected, found = rows.join(lookup, "k", how), join_hot_keys(rows, lookup, "k", how)
    assert found.columns == expected.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_the_rows_of_a_hot_key_are_dealt_over_many_tasks(spark):
    rows = spark.range(0, 30_000, 1, 8).withColumn("k", F.lit(1))
    lookup = spark.createDataFrame([(1, "a")], "k int, name string").groupBy("k").agg(F.max("name").alias("name"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = join_hot_keys(rows, lookup.hint("merge"), "k").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(r["count"] for r in tasks) < 15_000
