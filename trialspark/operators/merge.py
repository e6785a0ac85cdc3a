"""Keep a curated table current by merging batches of new listings into it.

A merge writes only the batch's own rows.  The survivor of a registry number is
the first row in a fixed total order, so it is the same whether rows are curated
together or batch by batch, in any order, and merging a batch twice changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.operators.curation import curate_table
from trialspark.sources.catalog import Warehouse
from trialspark.tables import KEY, MODELED, modeled_schema


class MergedTable:
    """Curated table ``name`` together with the batches merged since it was written.

    ``<name>`` holds the rows of the last refresh or compaction, ``<name>_updates``
    the survivors of each later batch, and the view ``<name>_current`` the
    survivors of both: the current table.  Only registry numbers with updates are
    put in order again to read it.
    """

    def __init__(self, warehouse: Warehouse, name: str, layer: str = "curated") -> None:
        self.warehouse, self.name, self.layer = warehouse, name, layer
        self.updates = f"{name}_updates"
        for table in (name, self.updates):
            if not warehouse.exists(layer, table):
                warehouse.open_table(layer, table, modeled_schema(name))
        self.current = warehouse.qualified(layer, f"{name}_current")
        warehouse.create_view(layer, f"{name}_current", self._current_sql())

    def _current_sql(self) -> str:
        """Rows without updates as they are; of those with updates, the first per registry number."""
        spec = MODELED[self.name]
        columns = ", ".join(spec.output_columns)
        order = ", ".join(f"{column} NULLS LAST" for column in spec.survivor_order())
        table, updates = (self.warehouse.qualified(self.layer, t) for t in (self.name, self.updates))
        updated = f"(SELECT DISTINCT {KEY} AS updated FROM {updates}) ON {KEY} <=> updated"
        return f"""
            SELECT {columns} FROM {table} LEFT ANTI JOIN {updated}
            UNION ALL
            SELECT {columns} FROM (
                SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY {order}) AS place FROM (
                    SELECT {columns} FROM {updates} UNION ALL SELECT {columns} FROM {table} LEFT SEMI JOIN {updated}
                )
            ) WHERE place = 1"""

    def read(self) -> DataFrame:
        """The current rows, one per registry number."""
        return self.warehouse.table(self.layer, f"{self.name}_current")

    def rows_of(self, keys: DataFrame, key: str) -> DataFrame:
        """All stored rows whose registry number is in column ``key`` of ``keys``; the first of each number is current."""
        columns = MODELED[self.name].output_columns
        tables = [self.warehouse.table(self.layer, table).select(*columns) for table in (self.name, self.updates)]
        return tables[0].unionByName(tables[1]).join(keys, F.col(KEY).eqNullSafe(F.col(key)), "left_semi")

    def merge(self, batch: DataFrame) -> None:
        """Merge modeled rows: new registry numbers are added, and a row is replaced by one that comes before it."""
        self.warehouse.append(curate_table(batch, self.name), self.layer, self.updates, schema=modeled_schema(self.name))

    def compact(self) -> None:
        """Write the current rows as the table itself, and start with no updates again.

        Run it between merges, not beside one.  A failure between the two writes
        leaves updates that are already in the table, which changes no row.
        """
        self.warehouse.replace(self.read(), self.layer, self.name, schema=modeled_schema(self.name), bucket_by=KEY)
        self.drop_updates()

    def drop_updates(self) -> None:
        """Forget the merged batches, as after a refresh of the whole table."""
        self.warehouse.replace(self.warehouse.table(self.layer, self.updates).limit(0), self.layer, self.updates)
