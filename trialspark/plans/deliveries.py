"""Bring the curated tables up to date with a complete new delivery of the extracts, and record what changed.

The new tables are written beside the current ones and compared with them; only
then does the catalog point to them.  A run that fails earlier leaves the current
tables in place and can be repeated.  Both versions are bucketed by registry
number, so comparing them moves only the rows that differ.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.operators.curation import curate_table
from trialspark.operators.merge import MergedTable
from trialspark.operators.modeling import model_table
from trialspark.sources.catalog import Warehouse, replace_many
from trialspark.tables import CURATED_TABLES, KEY, MODELED, modeled_schema

INCOMING = "{}__incoming"


def changed_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(nct_number, change)`` of registry numbers ``added``, ``removed`` or ``changed`` between two curated tables.

    Each table has one row per number, null being one.  Nulls equal each other.
    """
    before = old.select(F.col(KEY).alias("old_key"), F.struct(*old.columns).alias("before"))
    after = new.select(F.col(KEY).alias("new_key"), F.struct(*old.columns).alias("after"))
    both = before.join(after, F.col("old_key") == F.col("new_key"), "full").where(~F.col("before").eqNullSafe(F.col("after")))
    # The rows without a number did not meet in the join; they do in this grouping of the few rows left.
    rows = both.groupBy(F.coalesce("old_key", "new_key").alias(KEY)).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return rows.where(~F.col("before").eqNullSafe(F.col("after"))).select(KEY, change.alias("change"))


def apply_delivery(warehouse: Warehouse, extracts: Mapping[str, DataFrame], parallelism: int = 8) -> DataFrame:
    """Replace every curated table that comes from ``extracts``, and write ``reporting.delivery_changes``.

    Returns that table: ``table_name``, ``nct_number`` and ``change`` for each
    curated row that the delivery added, removed or changed.  Studies that are no
    longer delivered go from all tables.  Batches merged since the last delivery
    count as current rows and are dropped, as the new delivery holds them.
    """
    names = [name for name in CURATED_TABLES if MODELED[name].source in extracts]
    replace_many(
        warehouse,
        "curated",
        {INCOMING.format(n): (lambda n=n: curate_table(model_table(extracts[MODELED[n].source], n), n)) for n in names},
        {INCOMING.format(n): modeled_schema(n) for n in names},
        parallelism,
        bucket_by=KEY,
    )

    def current(name: str) -> DataFrame:
        if warehouse.exists("curated", f"{name}_updates"):
            return MergedTable(warehouse, name).read()
        if warehouse.exists("curated", name):
            return warehouse.table("curated", name)
        return warehouse.spark.createDataFrame([], modeled_schema(name))

    parts = [
        changed_keys(current(n), warehouse.table("curated", INCOMING.format(n))).select(F.lit(n).alias("table_name"), KEY, "change")
        for n in names
    ]
    changes = warehouse.replace(reduce(DataFrame.unionByName, parts), "reporting", "delivery_changes")
    for name in names:
        warehouse.take_over("curated", name, INCOMING.format(name))
        if warehouse.exists("curated", f"{name}_updates"):
            MergedTable(warehouse, name).drop_updates()
    return changes
