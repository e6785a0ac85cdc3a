"""Full refresh: staging, modeled and curated layers rebuilt from the extracts.

One session walks the table specs.  Every table is replaced rather than
appended to, so running the refresh twice leaves the same tables.  Curated
tables read the written modeled tables, so a failure part-way leaves every
finished table usable and a rerun starts from the extracts again.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.operators.audits import audit_key_cardinality
from trialspark.operators.curation import curate_table
from trialspark.operators.merge import MergedTable
from trialspark.operators.modeling import ISO_DATE, model_table, strict_date
from trialspark.sources.catalog import Warehouse, conform, replace_many
from trialspark.sources.csv_files import read_csv_extract
from trialspark.tables import (
    CURATED_TABLES,
    DATE_COLUMNS,
    KEY,
    MODELED,
    MODELED_TABLES,
    STAGED_TABLES,
    SUPPLEMENTS,
    modeled_schema,
    staged_key,
    staged_schema,
)


def layer_summaries(tables: list[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """Per ``(layer, table_name, df, key)``: rows, distinct non-null keys and null keys,
    counted for all tables in one aggregation."""
    counts = audit_key_cardinality(tables)
    return counts.select(
        "layer",
        "table_name",
        "row_count",
        "distinct_keys",
        (F.col("row_count") - F.col("non_null_keys")).alias("null_keys"),
    )


def _write_modeled(warehouse: Warehouse, staged: Mapping[str, DataFrame], parallelism: int) -> dict[str, DataFrame]:
    return replace_many(
        warehouse,
        "modeled",
        {n: (lambda n=n: model_table(staged[MODELED[n].source], n)) for n in MODELED_TABLES},
        {n: modeled_schema(n) for n in MODELED_TABLES},
        parallelism,
    )


def write_curated(warehouse: Warehouse, modeled: Mapping[str, DataFrame], parallelism: int = 8) -> dict[str, DataFrame]:
    """Write the curated tables of ``modeled``, bucketed by registry number; batches merged into earlier ones are dropped."""
    names = [n for n in CURATED_TABLES if n in modeled]
    curated = replace_many(
        warehouse,
        "curated",
        {n: (lambda n=n: curate_table(modeled[n], n)) for n in names},
        {n: modeled_schema(n) for n in names},
        parallelism,
        bucket_by=KEY,
    )
    for name in names:
        if warehouse.exists("curated", f"{name}_updates"):
            MergedTable(warehouse, name).drop_updates()
    return curated


def _written(staging: Mapping[str, DataFrame], modeled: Mapping[str, DataFrame], curated: Mapping[str, DataFrame]) -> DataFrame:
    tables = [("staging", t, df, staged_key(t)) for t, df in staging.items()]
    tables += [("modeled", n, df, KEY) for n, df in modeled.items()]
    tables += [("curated", n, df, KEY) for n, df in curated.items()]
    return layer_summaries(tables)


def refresh_registry(
    warehouse: Warehouse,
    extracts: Mapping[str, DataFrame],
    dump: bool = False,
    parallelism: int = 8,
) -> DataFrame:
    """Write the 12 staged, 14 modeled and 13 curated tables; return their counts.

    ``extracts`` maps each staged table name to its rows.  Staging tables are
    the typed extracts and modeled tables are projections of the same rows, so
    both layers are written at once, ``parallelism`` tables at a time each;
    curated tables then read the written modeled tables.  Curated tables are
    bucketed by registry number, so reports joining them read co-located
    buckets without a shuffle.  The result has one row per written table (39
    in all).  A study date that does not parse fails the refresh while the
    modeled studies are written.
    """
    schemas = {t: staged_schema(t) for t in STAGED_TABLES}
    typed = {t: conform(extracts[t], schema) for t, schema in schemas.items()}
    warehouse.create_database("staging")
    warehouse.create_database("modeled")
    with ThreadPoolExecutor(max_workers=2) as pool:
        staging_job = pool.submit(
            replace_many, warehouse, "staging", {t: (lambda t=t: typed[t]) for t in typed}, schemas, parallelism
        )
        modeled_job = pool.submit(_write_modeled, warehouse, typed, parallelism)
        staging, modeled = staging_job.result(), modeled_job.result()
    if dump:
        for name in CURATED_TABLES:
            warehouse.dump_records(modeled[name], "curated", name, "before")
    curated = write_curated(warehouse, modeled, parallelism)
    if dump:
        for name in CURATED_TABLES:
            warehouse.dump_records(curated[name], "curated", name, "after")
    return _written(staging, modeled, curated)


def refresh_from_csv(
    warehouse: Warehouse, files: Mapping[str, str], date_format: str = ISO_DATE, parallelism: int = 8
) -> DataFrame:
    """Load all 15 extracts from CSV, then rebuild the modeled and curated tables; return every table's counts.

    ``files`` maps each staged table to its file or folder.  Columns are found by
    header name, whatever its case.  The study dates are given in ``date_format``
    and staged as ISO text.  Every file is parsed once: the later layers read the
    written staging tables.  A missing column, or a value that does not fit its
    type or format, fails the run.
    """

    def extract(table: str) -> DataFrame:
        rows = read_csv_extract(warehouse.spark, files[table], staged_schema(table))
        if table != "clinical_studies_main":
            return rows
        return rows.withColumns({c: strict_date(c, date_format).cast("string") for c in DATE_COLUMNS})

    tables = STAGED_TABLES + SUPPLEMENTS
    staging = replace_many(
        warehouse, "staging", {t: (lambda t=t: extract(t)) for t in tables}, {t: staged_schema(t) for t in tables}, parallelism
    )
    modeled = _write_modeled(warehouse, staging, parallelism)
    return _written(staging, modeled, write_curated(warehouse, modeled, parallelism))


def freeze_release(warehouse: Warehouse, release: str, extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Write the 14 modeled tables as a release that is never overwritten; return every table's counts.

    Figures that were published from a release can be checked against it later.
    A second run with the same name fails and leaves the release as it is.
    """
    layer = f"release_{release}"
    tables = {n: warehouse.create(model_table(extracts[MODELED[n].source], n), layer, n) for n in MODELED_TABLES}
    return layer_summaries([(layer, n, df, KEY) for n, df in tables.items()])
