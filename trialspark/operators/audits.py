"""Data-quality audits: key cardinality, duplicates, singletons and orphans.

Every audit labels its rows with the table (and layer or key column) it
describes, so one result covers many tables.  Counts of keys are aggregated
before any join, so a registry number holding a large share of a table's rows
is combined map-side instead of landing whole in one join task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.tables import KEY


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _labels(spark: SparkSession, names: Sequence[tuple[str, ...]], columns: Sequence[str]) -> DataFrame:
    """A small DataFrame of table labels, so tables without rows still get a row."""
    return spark.createDataFrame([tuple(n) for n in names], ", ".join(f"{c} string" for c in columns))


def audit_key_cardinality(tables: Sequence[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """Row count against key counts for ``(layer, table_name, df, key)`` entries.

    The keys of all tables are unioned with their labels and counted in one
    aggregation, so the audit costs one shuffle however many tables it covers.
    """
    keyed = _union(
        [
            df.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key"))
            for layer, name, df, key in tables
        ]
    )
    counts = keyed.groupBy("layer", "table_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("key").alias("non_null_keys"),
        F.count_distinct("key").alias("distinct_keys"),
    )
    spark = tables[0][2].sparkSession
    labels = _labels(spark, [(layer, name) for layer, name, _, _ in tables], ("layer", "table_name"))
    return labels.join(counts, ["layer", "table_name"], "left").select(
        "layer",
        "table_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "non_null_keys", "distinct_keys")],
    )


def audit_candidate_keys(df: DataFrame, candidates: Sequence[str] = (KEY, "rank")) -> DataFrame:
    """Whether each candidate column could key ``df``: no null and all values distinct."""
    rows = []
    for column in candidates:
        counted = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(column).alias("non_null"),
            F.count_distinct(column).alias("distinct_values"),
        )
        rows.append(
            counted.select(
                F.lit(column).alias("candidate_key"),
                "row_count",
                "distinct_values",
                ((F.col("distinct_values") == F.col("row_count")) & (F.col("non_null") == F.col("row_count"))).alias(
                    "is_unique"
                ),
            )
        )
    return _union(rows)


def _labelled_occurrences(tables: Sequence[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """``(table_name, key_column, key_value, occurrences)`` over all tables in one
    aggregation; the counts combine map-side, so a hot key costs one row per task."""
    keyed = _union(
        [
            df.select(
                F.lit(name).alias("table_name"),
                F.lit(label).alias("key_column"),
                F.col(key).cast("string").alias("key_value"),
            )
            for name, label, df, key in tables
        ]
    )
    return keyed.groupBy("table_name", "key_column", "key_value").agg(F.count(F.lit(1)).alias("occurrences"))


def audit_duplicate_keys(tables: Sequence[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """Key values held by more than one row, for ``(table_name, key_column, df, key)`` entries."""
    return _labelled_occurrences(tables).where(F.col("occurrences") > 1)


def audit_singleton_keys(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Key values held by exactly one row, for ``(table_name, df, key)`` entries."""
    counted = _labelled_occurrences([(name, "key", df, key) for name, df, key in tables])
    return counted.where(F.col("occurrences") == 1).select("table_name", "key_value")


def audit_duplicate_records(df: DataFrame, columns: Sequence[str], limit: int = 10, key: str = KEY) -> DataFrame:
    """The ``limit`` most repeated natural keys, counting rows with a registry number.

    Null-key groups count 0 and never qualify.  Ties go to the smaller key
    columns, nulls first.  The limit is the report's point: a top list.
    """
    columns = list(columns)
    counted = df.groupBy(*columns).agg(F.count(key).alias("occurrences")).where(F.col("occurrences") > 1)
    return counted.orderBy(F.desc("occurrences"), *[F.col(c).asc_nulls_first() for c in columns]).limit(limit)


def audit_duplicate_records_by_table(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]], limit: int = 10, key: str = KEY
) -> DataFrame:
    """:func:`audit_duplicate_records` for several tables in one labelled result.

    Each table keeps its own natural key, so the key is returned as JSON text
    (nulls written out) next to the table's name and the occurrences.
    """
    parts = []
    for name, (df, columns) in tables.items():
        top = audit_duplicate_records(df, columns, limit, key)
        natural_key = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
        parts.append(top.select(F.lit(name).alias("table_name"), natural_key.alias("natural_key"), "occurrences"))
    return _union(parts)


def audit_orphans(parent: DataFrame, children: Mapping[str, DataFrame], key: str = KEY) -> DataFrame:
    """Rows of each child whose key is null or missing from ``parent``; zero counts kept.

    All children's keys are unioned with their table names and checked against
    the parent's distinct keys in one join.
    """
    keyed = _union([child.select(F.lit(name).alias("table_name"), F.col(key).alias("child_key")) for name, child in children.items()])
    parent_keys = (
        parent.select(F.col(key).alias("child_key")).where(F.col("child_key").isNotNull()).distinct().withColumn("present", F.lit(True))
    )
    marked = keyed.join(parent_keys, "child_key", "left")
    counts = marked.groupBy("table_name").agg(F.count_if(F.col("present").isNull()).alias("orphan_rows"))
    labels = _labels(parent.sparkSession, [(n,) for n in children], ("table_name",))
    return labels.join(counts, "table_name", "left").select(
        "table_name", F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("bigint").alias("orphan_rows")
    )


def audit_referential_integrity(
    spark: SparkSession,
    parent: DataFrame,
    children: Mapping[str, tuple[DataFrame, str]],
    key: str = KEY,
) -> DataFrame:
    """Child rows and orphan rows of every child table, in one labelled result.

    Child keys are first counted per ``(table, key)``, then one join against the
    parent's distinct keys marks the missing ones; tables without rows still
    get a row of zeros.
    """
    keyed = _union(
        [df.select(F.lit(name).alias("table_name"), F.col(child_key).alias("child_key")) for name, (df, child_key) in children.items()]
    )
    per_key = keyed.groupBy("table_name", "child_key").agg(F.count(F.lit(1)).alias("rows"))
    parent_keys = parent.select(F.col(key).alias("child_key")).where(F.col("child_key").isNotNull()).distinct()
    marked = per_key.join(
        parent_keys.withColumn("present", F.lit(True)), "child_key", "left"
    )
    totals = marked.groupBy("table_name").agg(
        F.sum("rows").alias("child_rows"),
        F.sum(F.when(F.col("present").isNull(), F.col("rows")).otherwise(F.lit(0))).alias("orphan_rows"),
    )
    names = spark.createDataFrame([(n,) for n in children], "table_name string")
    return names.join(totals, "table_name", "left").select(
        "table_name",
        F.coalesce(F.col("child_rows"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
    )


def audit_curated_unique(tables: Mapping[str, DataFrame], key: str = KEY) -> DataFrame:
    """After curation: rows, distinct keys (null as one), keys held twice or more, pass flag.

    Keys of all tables are counted in one aggregation and summarised per table.
    """
    per_key = _labelled_occurrences([(name, key, df, key) for name, df in tables.items()])
    summary = per_key.groupBy("table_name").agg(
        F.sum("occurrences").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("occurrences") > 1).alias("duplicated_keys"),
    )
    spark = next(iter(tables.values())).sparkSession
    labels = _labels(spark, [(n,) for n in tables], ("table_name",))
    filled = labels.join(summary, "table_name", "left").select(
        "table_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "distinct_keys", "duplicated_keys")],
    )
    return filled.withColumn("passed", F.col("duplicated_keys") == 0)
