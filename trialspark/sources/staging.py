"""Readers for staged extracts stored as Parquet.

Each extract is read with its declared schema, so no file is sampled for type
inference and Catalyst can push filters and column pruning into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trialspark.tables import STAGED_TABLES, staged_schema


def staged_path(folder: str, table: str) -> str:
    """Location of one staged extract inside a folder of extracts."""
    return os.path.join(folder, f"{table}.parquet")


def read_staged(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one staged extract from ``folder`` with its declared schema."""
    return spark.read.schema(staged_schema(table)).parquet(staged_path(folder, table))


def read_all_staged(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All twelve staged extracts of a folder, by table name."""
    return {table: read_staged(spark, folder, table) for table in STAGED_TABLES}
