"""Layer builders shared by the ready-to-run jobs.

A job reads the staged extracts of one folder and derives the modeled and
curated layers lazily, so a report over curated tables is one Spark plan from
the Parquet scans to the result: Catalyst prunes unread columns and pushes
filters into the scans, and the curation shuffle on ``nct_number`` also serves
the report's joins on that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialspark.operators.curation import curate_table
from trialspark.operators.modeling import model_table
from trialspark.sources.staging import read_staged
from trialspark.tables import MODELED


def staged(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Staged extract ``table`` of ``folder``."""
    return read_staged(spark, folder, table)


def modeled(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Modeled table ``name`` derived from the folder's staged extract."""
    return model_table(read_staged(spark, folder, MODELED[name].source), name)


def curated(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Curated table ``name``: one row per registry number, derived from staging."""
    return curate_table(modeled(spark, folder, name), name, narrow_order=True)
