"""CSV extracts: one header row, RFC 4180 quoting, fields that span lines.

Extracts are read with the staged table's declared schema, never inferred, so
ZIP codes keep their leading zeros and flags read as booleans.  Quoted fields
may hold commas, doubled quotes and line breaks.  Spark's own reader gives a
file with such records to one task, which suits files up to ``WHOLE_FILE_BYTES``.
Larger ones are read as lines, which Spark splits between tasks, and the lines
are put together to records: a line break belongs to a field if an odd number of
quotes stands before it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trialspark.sources.catalog import Warehouse, replace_many
from trialspark.tables import staged_schema

#: Size up to which one task reads a whole file; putting lines together costs a shuffle and a second pass.
WHOLE_FILE_BYTES = 128 << 20

CSV_RECORD_OPTIONS = {"quote": '"', "escape": '"', "mode": "FAILFAST"}

CSV_READ_OPTIONS = {**CSV_RECORD_OPTIONS, "header": "true", "multiLine": "true", "enforceSchema": "false"}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its file, the part of the file it was read from, its place there and whether its quotes are odd."""
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("line"),
        "value",
        (quotes % 2).alias("odd"),
    )


def _parts(lines: DataFrame) -> DataFrame:
    """Per part of a file: whether it starts inside a quoted field, the line closing that field, and the part where the field's record starts."""
    parts = lines.groupBy("file", "part").agg(
        (F.sum("odd") % 2).alias("odd"),
        F.min(F.when(F.col("odd") == 1, F.col("line"))).alias("closing"),
        F.min_by(F.endswith("value", F.lit("\r")), "line").alias("returns"),
    )
    in_file = Window.partitionBy("file").orderBy("part")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 1
    parts = parts.select("file", "part", "closing", inside.alias("inside"), F.first("returns").over(in_file).alias("returns"))
    with_start = F.when(~F.col("inside") | F.col("closing").isNotNull(), F.col("part"))
    return parts.withColumn("start", F.last(with_start, ignorenulls=True).over(before))


def _records(spark: SparkSession, path: str) -> DataFrame:
    """Text of every record, and whether it is its file's header.

    The lines that end a record begun in an earlier part of the file go to that
    part; then each part holds whole records and is put together by itself.
    """
    lines = _lines(spark, path)
    lines = lines.join(F.broadcast(_parts(lines)), ["file", "part"])
    carried = F.col("inside") & (F.col("closing").isNull() | (F.col("line") <= F.col("closing")))
    value = F.when(F.col("returns"), F.regexp_replace("value", "\r$", "")).otherwise(F.col("value"))
    lines = lines.select("file", F.when(carried, F.col("start")).otherwise(F.col("part")).alias("home"), "part", "line", value.alias("value"), "odd")
    in_order = Window.partitionBy("file", "home").orderBy("part", "line")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("starts", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 0)
    lines = lines.where(~F.col("starts") | (F.col("value") != ""))
    number = F.sum(F.col("starts").cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    records = lines.withColumn("record", number).groupBy("file", "home", "record").agg(
        F.array_sort(F.collect_list(F.struct("part", "line", "value"))).alias("lines")
    )
    text = F.array_join("lines.value", "\n")
    # Without its quoted stretches, a record has quotes only between commas, or a stray quote joined lines that are records.
    stray = (F.size("lines") > 1) & F.regexp_replace(text, '"[^"]*+"', '"').rlike('[^,"]"|"[^,"]')
    failure = F.raise_error(F.concat(F.lit("Malformed CSV: quote inside an unquoted field of "), "file", F.lit(": "), F.left(text, F.lit(200))))
    return records.select(
        "file",
        ((F.col("home") == 0) & (F.col("record") == 1)).alias("is_header"),
        F.when(stray, failure).otherwise(text).alias("text"),
    )


def _parsed(text: Column, schema: StructType) -> Column:
    return F.from_csv(text, schema.toDDL(), CSV_RECORD_OPTIONS)


def _read_in_parts(spark: SparkSession, path: str, header: list[str], fields: StructType) -> DataFrame:
    """All rows as ``fields``, each file read by many tasks; a file with another header fails the read."""
    records = _records(spark, path)
    names = _parsed(F.when(F.col("is_header"), F.lower("text")), StructType([StructField(c, StringType()) for c in fields.names]))
    same = F.array(*[names[c] for c in fields.names]) == F.array(*[F.lit(name.lower()) for name in header])
    other_header = F.raise_error(F.concat(F.lit("CSV files of one folder have different headers: "), "file"))
    is_row = F.when(~F.col("is_header"), True).when(same, False).otherwise(other_header.cast("boolean"))
    return records.where(is_row).select(F.inline(F.array(_parsed(F.col("text"), fields))))


def _largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest file; no content is read."""
    return spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0


def read_csv_extract(
    spark: SparkSession, path: str, schema: StructType, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Read one CSV extract (a file or a folder of files) with a declared schema.

    Columns are found by their header, in any order and case; ``renames`` maps a
    header to the column it stands for.  Columns that are not declared are left out, a
    missing one fails the read, and so do malformed records and files of one
    folder whose headers differ.  In files read in parts, a field that holds quotes
    without being quoted fails the read where it hides a record's end.  Empty text
    reads as null.
    """
    header = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
    stands_for = {name.lower(): column.lower() for name, column in (renames or {}).items()}
    column = {name: stands_for.get(name.lower(), name.lower()) for name in header}
    given = {column[name]: name for name in header}
    if missing := [name for name in schema.names if name.lower() not in given]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    types = {field.name.lower(): field.dataType for field in schema}
    found = StructType([StructField(name, types.get(column[name], StringType())) for name in header])
    if _largest_file(spark, path) > WHOLE_FILE_BYTES:
        # Numbered, as headers may hold any character.
        place = {name: f"c{i}" for i, name in enumerate(header)}
        rows = _read_in_parts(spark, path, header, StructType([StructField(place[f.name], f.dataType) for f in found]))
    else:
        place = {name: f"`{name}`" for name in header}
        rows = spark.read.schema(found).options(**CSV_READ_OPTIONS).csv(path)

    def value(name: str) -> Column:
        field = F.col(place[given[name.lower()]])
        return F.nullif(field, F.lit("")) if schema[name].dataType == StringType() else field

    return rows.select([value(name).alias(name) for name in schema.names])


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a header, quoting only where needed and keeping
    leading and trailing spaces; nulls become empty unquoted fields."""
    df.write.options(**CSV_WRITE_OPTIONS).csv(path)


def load_csv_extract(warehouse: Warehouse, table: str, path: str, append: bool = False) -> DataFrame:
    """Load one extract into its staging table, replacing it or appending to it."""
    rows = read_csv_extract(warehouse.spark, path, staged_schema(table))
    if append:
        return warehouse.append(rows, "staging", table, schema=staged_schema(table))
    return warehouse.replace(rows, "staging", table, schema=staged_schema(table))


def load_csv_extracts(warehouse: Warehouse, files: Mapping[str, str], parallelism: int = 8) -> DataFrame:
    """Load several extracts (table name -> path) into staging; rows loaded per table.

    The files are independent, so up to ``parallelism`` load at once.
    """
    spark = warehouse.spark
    loaded = replace_many(
        warehouse,
        "staging",
        {t: (lambda t=t: read_csv_extract(spark, files[t], staged_schema(t))) for t in files},
        {t: staged_schema(t) for t in files},
        parallelism,
    )
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows_loaded")).select(F.lit(table).alias("table_name"), "rows_loaded")
        for table, df in loaded.items()
    ]
    return reduce(DataFrame.unionByName, counts)
