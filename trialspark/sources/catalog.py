"""The table catalog: layered databases of Parquet tables under a shared root.

Every replacing write goes to a fresh versioned folder, and the catalog entry is
then pointed at it in one step.  Readers of the old version keep working, a table can be
rebuilt from a plan that reads it, and no folder is ever deleted: replacing a
table never removes files that another run or user may still hold.  Appends add
files to the table's current folder.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialspark.session import work_root

DEFAULT_LAYERS = {
    "staging": "staging",
    "modeled": "modeled",
    "curated": "curated",
    "reporting": "reporting",
}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def new_version() -> str:
    """A folder name that no earlier write used."""
    return f"v{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:12]}"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name into a declared schema (a typed sink)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _default_buckets(spark: SparkSession) -> int:
    """The session's shuffle partitions, or 200 when that setting is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    return int(value) if str(value).isdigit() else 200


class Warehouse:
    """Databases for the staging, modeled, curated and reporting layers.

    ``root`` defaults to the session's shared working folder; database names
    are parameters so several chains can live side by side.  ``key_buckets``
    is the bucket count of tables written bucketed by a key (default: the
    session's shuffle partitions); tables sharing it join on that key without
    a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        layers: dict[str, str] | None = None,
        key_buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = (root or os.path.join(work_root(spark), "warehouse")).rstrip("/")
        self.layers = dict(DEFAULT_LAYERS)
        self.layers.update(layers or {})
        self.key_buckets = key_buckets or _default_buckets(spark)
        self._created: set[str] = set()

    # -- names and locations -------------------------------------------------
    def database(self, layer: str) -> str:
        return self.layers.get(layer, layer)

    def qualified(self, layer: str, table: str) -> str:
        return f"{_quote(self.database(layer))}.{_quote(table)}"

    def create_database(self, layer: str) -> str:
        """``CREATE DATABASE IF NOT EXISTS`` for one layer; returns its name."""
        db = self.database(layer)
        if db not in self._created:
            location = os.path.join(self.root, db)
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(db)} LOCATION '{location}'")
            self._created.add(db)
        return db

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(layer, table))

    def _details(self, layer: str, table: str) -> dict[str, str]:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, table)}").collect()
        return {row["col_name"]: row["data_type"] for row in rows}

    def location(self, layer: str, table: str) -> str:
        """Folder the catalog entry currently points at."""
        return self._details(layer, table)["Location"]

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, table))

    # -- writes --------------------------------------------------------------
    def open_table(self, layer: str, table: str, schema: StructType) -> DataFrame:
        """A table that other writes append to, at a fixed folder; empty if nothing is there yet.

        Files that an earlier application left in the folder are taken up, so
        appended rows outlive a catalog that does not.
        """
        db = self.create_database(layer)
        columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema)
        location = os.path.join(self.root, db, table, "appended")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(layer, table)} ({columns}) USING parquet LOCATION '{location}'")
        return self.table(layer, table)

    def take_over(self, layer: str, table: str, written: str) -> None:
        """Give ``table`` the files of table ``written``, whose entry then goes.

        Where both have the same columns and buckets, readers find either the old
        or the new rows at any moment; only a change of layout needs a new entry.
        """
        if self.exists(layer, table):
            old, new = self._details(layer, table), self._details(layer, written)
            same_buckets = all(old.get(k) == new.get(k) for k in ("Num Buckets", "Bucket Columns"))
            if same_buckets and self.table(layer, table).schema == self.table(layer, written).schema:
                self.spark.sql(f"ALTER TABLE {self.qualified(layer, table)} SET LOCATION '{new['Location']}'")
                self.spark.sql(f"DROP TABLE {self.qualified(layer, written)}")
                return
            self.spark.sql(f"DROP TABLE {self.qualified(layer, table)}")
        self.spark.sql(f"ALTER TABLE {self.qualified(layer, written)} RENAME TO {self.qualified(layer, table)}")

    def replace(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        schema: StructType | None = None,
        bucket_by: str | None = None,
    ) -> DataFrame:
        """Write ``df`` as the new contents of a table, replacing old rows.

        With ``schema`` the rows are conformed to it first (select and cast by
        name).  With ``bucket_by`` the files are bucketed (and sorted) by that
        column into ``key_buckets`` buckets, so later joins and aggregations on
        it between such tables need no shuffle.  Returns the table as read back
        from the catalog.
        """
        if schema is not None:
            df = conform(df, schema)
        # Write under a fresh name first, so a failed write leaves the old table in place.
        db, version = self.create_database(layer), new_version()
        written = f"{table}__{version.replace('-', '_')}"
        writer = df.write.format("parquet").option("path", os.path.join(self.root, db, table, version))
        if bucket_by is not None:
            writer = writer.bucketBy(self.key_buckets, bucket_by).sortBy(bucket_by)
        writer.saveAsTable(f"{db}.{written}")
        self.take_over(layer, table, written)
        return self.table(layer, table)

    def create(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """``CREATE TABLE AS``: fails when the table already exists."""
        if self.exists(layer, table):
            raise ValueError(f"table {layer}.{table} already exists")
        return self.replace(df, layer, table)

    def append(self, df: DataFrame, layer: str, table: str, schema: StructType | None = None) -> DataFrame:
        """Add rows to a table, creating it when absent; old rows stay."""
        if schema is not None:
            df = conform(df, schema)
        if not self.exists(layer, table):
            return self.replace(df, layer, table)
        current = self.table(layer, table)
        df = conform(df, current.schema)
        df.write.insertInto(self.qualified(layer, table))  # keeps the table's buckets, unlike a write to its folder
        self.spark.catalog.refreshTable(self.qualified(layer, table))  # a stream's rows come from a session of its own
        return self.table(layer, table)

    def dump_records(self, df: DataFrame, layer: str, table: str, stage: str) -> str:
        """Write each record as one JSON line, for eyeballing before/after a job."""
        path = os.path.join(self.root, "dumps", self.database(layer), table, stage, new_version())
        df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value")).write.text(path)
        return path

    # -- views ---------------------------------------------------------------
    def create_view(self, layer: str, view: str, sql: str) -> DataFrame:
        """``CREATE OR REPLACE VIEW`` over catalog tables; returns the view's rows."""
        self.create_database(layer)
        name = self.qualified(layer, view)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
        return self.spark.table(name)


def replace_many(
    warehouse: Warehouse,
    layer: str,
    tables: Mapping[str, Callable[[], DataFrame]],
    schemas: Mapping[str, StructType] | None = None,
    parallelism: int = 8,
    bucket_by: str | None = None,
) -> dict[str, DataFrame]:
    """Replace several independent tables of one layer, up to ``parallelism`` at a time.

    Each value builds the table's rows.  Spark runs the writes as concurrent jobs
    of one session, so small tables do not wait behind large ones and the
    cluster stays busy between jobs.
    """
    warehouse.create_database(layer)
    schemas = schemas or {}

    def write(name: str) -> DataFrame:
        return warehouse.replace(tables[name](), layer, name, schema=schemas.get(name), bucket_by=bucket_by)

    if parallelism <= 1:
        return {name: write(name) for name in tables}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = {name: pool.submit(write, name) for name in tables}
        return {name: future.result() for name, future in futures.items()}
