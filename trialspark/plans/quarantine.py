"""Set aside staged child rows that belong to no registered study, before anything is modeled from them.

Every child table is divided into a checked table with the same columns and a
quarantine table that also says what is wrong.  The staged table stays as it is,
so a row can be looked up there, and a later run takes it back once its study
is registered.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.functions.joins import join_hot_keys
from trialspark.sources.catalog import Warehouse, replace_many
from trialspark.tables import KEY

CHECKED, QUARANTINE = "checked", "quarantine"


def quarantine_orphans(warehouse: Warehouse, studies: DataFrame, children: Mapping[str, DataFrame], parallelism: int = 8) -> DataFrame:
    """Write the ``checked`` and ``quarantine`` tables of all ``children``; return one row per orphaned record.

    A row is an orphan if its registry number is null or not among those of
    ``studies``.  Rows of a table that share a ``serialid`` are copies of one
    record; ``copies`` counts them.
    """
    # Joined by sorting: Spark guesses the size of this narrow list from the files and would broadcast it for each table.
    known = studies.select(KEY).where(F.col(KEY).isNotNull()).distinct().hint("merge")

    def checked(name: str) -> DataFrame:
        rows = children[name]
        return join_hot_keys(rows, known, KEY, "left_semi", deal_by=["serialid"]).select(*rows.columns)

    def orphans(name: str) -> DataFrame:
        reason = F.when(F.col(KEY).isNull(), "no number").otherwise("unknown study")
        rows = children[name]
        return join_hot_keys(rows, known, KEY, "left_anti", deal_by=["serialid"]).select(*rows.columns, reason.alias("reason"))

    replace_many(warehouse, CHECKED, {n: (lambda n=n: checked(n)) for n in children}, parallelism=parallelism)
    found = replace_many(warehouse, QUARANTINE, {n: (lambda n=n: orphans(n)) for n in children}, parallelism=parallelism)
    rows = [df.select(F.lit(name).alias("table_name"), "serialid", KEY, "reason") for name, df in found.items()]
    return reduce(DataFrame.unionByName, rows).groupBy("table_name", "serialid", KEY, "reason").agg(F.count("*").alias("copies"))
