"""Continuous ingestion of extract files into staging.

Files landing in a folder are read with the staged table's declared schema (no
inference) and appended to a Parquet staging folder by Spark's file sink.  The
sink and the checkpoint together make the append exactly-once: after a stop and
restart from the same checkpoint, no file is read twice and none is skipped.
Readers of the staging folder see only committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trialspark.sources.csv_files import CSV_READ_OPTIONS
from trialspark.tables import staged_schema


def extract_stream(
    spark: SparkSession, source_dir: str, table: str, file_format: str = "parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Streaming DataFrame over extract files of ``table`` landing in ``source_dir``.

    A batch takes all files that have arrived, or at most ``files_per_batch``.
    A CSV file whose header or values do not fit the table stops the stream.
    """
    reader = spark.readStream.schema(staged_schema(table))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_format == "csv":
        return reader.options(**CSV_READ_OPTIONS).csv(source_dir)
    return reader.format(file_format).load(source_dir)


def start_staging_stream(
    spark: SparkSession,
    source_dir: str,
    staging_dir: str,
    checkpoint_dir: str,
    table: str = "locations",
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append every new extract file of ``table`` to the staging folder."""
    stream = extract_stream(spark, source_dir, table, file_format, files_per_batch)
    return (
        stream.writeStream.format("parquet")
        .option("path", staging_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .queryName(f"stage_{table}")
        .start()
    )


def read_staging_output(spark: SparkSession, staging_dir: str, table: str = "locations") -> DataFrame:
    """The committed rows of a streamed staging folder."""
    return spark.read.schema(staged_schema(table)).parquet(staging_dir)
