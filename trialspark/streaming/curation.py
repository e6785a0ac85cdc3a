"""Keep a curated table current while listings arrive as a stream of files.

Each micro-batch is modeled and merged into the curated table, which writes only
the batch's rows.  Merging is idempotent, so a batch that Spark replays after a
failure leaves the same rows, and a stream that starts over with a new checkpoint
loses none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trialspark.operators.merge import MergedTable
from trialspark.operators.modeling import model_table
from trialspark.sources.catalog import Warehouse
from trialspark.streaming.ingest import extract_stream
from trialspark.tables import MODELED


def start_curation_stream(
    warehouse: Warehouse,
    source_dir: str,
    checkpoint_dir: str,
    name: str = "clinical_studies_main",
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Merge every new file of staged listings into curated table ``name``; ``<name>_current`` shows its rows."""
    table = MergedTable(warehouse, name)
    stream = extract_stream(warehouse.spark, source_dir, MODELED[name].source, file_format, files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(model_table(batch, name))

    return (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"curate_{name}")
        .start()
    )
