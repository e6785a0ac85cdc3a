"""Counts over a merged table that follow every delivery without counting the table again.

A delivery stores only what it changes: one less for the values of each row that
it replaces, one more for those of the row that now counts.  The sums of these
changes are the current counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from trialspark.operators.dedupe import survivor_sort
from trialspark.operators.merge import MergedTable
from trialspark.tables import KEY, MODELED, modeled_schema


class LiveCounts:
    """Rows of merged table ``table`` per combination of ``columns``, kept current in ``<name>_count_changes``.

    Deliveries have increasing numbers and come one at a time.  One that failed
    is repeated, under its own number, before the next: its changes are written
    before its rows, so a repetition finds either the same changes, which count
    once, or none.
    """

    def __init__(self, table: MergedTable, columns: Sequence[str]) -> None:
        self.table, self.columns, self.warehouse = table, list(columns), table.warehouse
        self.changes = f"{table.name}_count_changes"
        schema = modeled_schema(table.name)
        schema = StructType([schema[c] for c in self.columns]).add("delivery", IntegerType()).add("change", LongType())
        self.warehouse.open_table(table.layer, self.changes, schema)

    def _changes(self, batch: DataFrame) -> DataFrame:
        """What merging ``batch`` changes, from the current rows of its own registry numbers alone."""
        spec = MODELED[self.table.name]
        batch = batch.select(*spec.output_columns)
        keys = batch.select(F.col(KEY).alias("batch_key")).distinct()
        current = self.table.rows_of(keys, "batch_key")
        rows = current.withColumn("stored", F.lit(True)).unionByName(batch.withColumn("stored", F.lit(False)))
        order = survivor_sort(spec.survivor_order())
        first = F.row_number().over(Window.partitionBy(KEY).orderBy(*order)) == 1
        first_stored = F.col("stored") & (F.row_number().over(Window.partitionBy(KEY, "stored").orderBy(*order)) == 1)
        steps = rows.select(*self.columns, (first.cast("long") - first_stored.cast("long")).alias("change")).where("change <> 0")
        return steps.groupBy(*self.columns).agg(F.sum("change").alias("change")).where("change <> 0")

    def deliver(self, batch: DataFrame, delivery: int) -> None:
        """Merge the modeled rows of ``batch`` and store how they change the counts."""
        spark = batch.sparkSession
        arrived = spark.createDataFrame([(0,)], "change long")  # a delivery that changes nothing is known too
        changes = self._changes(batch).unionByName(arrived, allowMissingColumns=True)
        self.warehouse.append(changes.withColumn("delivery", F.lit(delivery)), self.table.layer, self.changes)
        self.table.merge(batch)

    def after_each_delivery(self) -> DataFrame:
        """``(delivery, *columns, rows)``: the counts as they stood after every delivery; combinations without rows are absent."""
        changes = self.warehouse.table(self.table.layer, self.changes).distinct()
        deliveries = changes.agg(F.collect_set("delivery")).scalar()
        in_order = Window.partitionBy(*self.columns).orderBy("delivery")
        per_delivery = changes.groupBy(*self.columns, "delivery").agg(F.sum("change").alias("change"))
        sums = per_delivery.select(
            *self.columns, F.col("delivery").alias("since"), F.sum("change").over(in_order).alias("rows"), F.lead("delivery").over(in_order).alias("until")
        )
        lasting = F.filter("deliveries", lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
        return sums.where("rows > 0").withColumn("deliveries", deliveries).select(F.explode(lasting).alias("delivery"), *self.columns, "rows")
