"""Upsert merges and streaming jobs on small invented batches."""

from __future__ import annotations

import os
import shutil
from collections import Counter

from trialspark.operators.curation import curate_table
from trialspark.operators.merge import MergedTable
from trialspark.operators.modeling import model_table
from trialspark.plans import views
from trialspark.plans.refresh import write_curated
from trialspark.sources.catalog import Warehouse
from trialspark.streaming.curation import start_curation_stream
from trialspark.streaming.ingest import read_staging_output, start_staging_stream
from trialspark.tables import staged_schema

SITES = "nct_number string, facility_name string, facility_city string, facility_state string, facility_zip string, facility_country string, serialid bigint"


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _site_rows():
    return [
        ("NCT1", "Old", None, None, None, None, 5),
        ("NCT1", "New", None, None, None, None, 3),
        ("NCT2", "Only", None, None, None, None, 9),
        (None, "Nobody", None, None, None, None, 7),
        (None, "Nobody earlier", None, None, None, None, 6),
        ("NCT3", "Later", None, None, None, None, 8),
    ]


def _merged(spark, folder, database):
    return MergedTable(Warehouse(spark, root=os.path.join(folder, "wh"), layers={"curated": database}), "locations")


def test_merging_batches_in_any_order_equals_curating_all(spark, scratch_dir):
    rows = _site_rows()
    whole = _rows(curate_table(spark.createDataFrame(rows, SITES), "locations"))
    for order in ([0, 1, 2], [2, 1, 0], [1, 0, 2]):
        batches = [rows[0:2], rows[2:4], rows[4:6]]
        table = _merged(spark, scratch_dir, "merged_" + "".join(map(str, order)))
        for index in order:
            table.merge(spark.createDataFrame(batches[index], SITES))
        assert _rows(table.read()) == whole


def test_merge_is_idempotent_and_keeps_lower_serialid(spark, scratch_dir):
    table = _merged(spark, scratch_dir, "merged_twice")
    table.merge(spark.createDataFrame(_site_rows()[1:2], SITES))
    for _ in range(2):
        table.merge(spark.createDataFrame(_site_rows()[0:1], SITES))
        assert _rows(table.read()) == Counter([_site_rows()[1]])


def test_merge_writes_only_the_batch_and_compaction_keeps_every_row(spark, scratch_dir):
    table = _merged(spark, scratch_dir, "merged_compacted")
    warehouse = table.warehouse
    warehouse.replace(curate_table(spark.createDataFrame(_site_rows()[:4], SITES), "locations"), "curated", "locations")
    before = set(warehouse.table("curated", "locations").inputFiles())
    table.merge(spark.createDataFrame(_site_rows()[4:], SITES))
    assert set(warehouse.table("curated", "locations").inputFiles()) == before
    assert warehouse.table("curated", "locations_updates").count() == 2
    whole = _rows(curate_table(spark.createDataFrame(_site_rows(), SITES), "locations"))
    assert _rows(table.read()) == whole
    table.compact()
    assert warehouse.table("curated", "locations_updates").count() == 0
    assert _rows(warehouse.table("curated", "locations")) == _rows(table.read()) == whole


def test_merged_rows_outlive_the_catalog(spark, scratch_dir):
    table = _merged(spark, scratch_dir, "merged_lost")
    table.merge(spark.createDataFrame(_site_rows(), SITES))
    rows = _rows(table.read())
    spark.sql("DROP VIEW merged_lost.locations_current")
    spark.sql("DROP TABLE merged_lost.locations_updates")
    assert _rows(_merged(spark, scratch_dir, "merged_lost").read()) == rows


def _drop(spark, rows, schema, inbox, index):
    staging = os.path.join(inbox, f".part-{index}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.startswith("part-")][0]
    shutil.copyfile(os.path.join(staging, part), os.path.join(inbox, f".incoming-{index}"))
    os.rename(os.path.join(inbox, f".incoming-{index}"), os.path.join(inbox, f"batch-{index}.parquet"))


def _staged_sites(rows):
    return [r + (r[6] + 100,) for r in rows]


def test_staging_stream_survives_restart_without_loss_or_repeats(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    schema = staged_schema("locations")
    staging = os.path.join(scratch_dir, "staging")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    rows = _staged_sites(_site_rows()) + _staged_sites(_site_rows()[:1])

    def start():
        return start_staging_stream(spark, inbox, staging, checkpoint, "locations")

    query = start()
    for index in range(3):
        _drop(spark, rows[index * 2 : index * 2 + 2], schema, inbox, index)
        query.processAllAvailable()
    query.stop()
    query = start()
    _drop(spark, rows[6:], schema, inbox, 3)
    query.processAllAvailable()
    query.stop()
    assert _rows(read_staging_output(spark, staging, "locations")) == Counter(rows)


def test_curation_stream_matches_batch_curation_after_restart(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    schema = staged_schema("clinical_studies_main")
    names = [f.name for f in schema.fields]

    def study(key, serialid, status):
        values = dict.fromkeys(names)
        values.update(nct_number=key, rank=serialid, serialid=serialid, source_serialid=serialid, overall_status=status)
        values.update(start_date="2020-01-01")
        return tuple(values[n] for n in names)

    batches = [
        [study("NCT1", 5, "Recruiting"), study("NCT2", 2, "Completed")],
        [study("NCT1", 3, "Terminated")],
        [study("NCT1", 9, "Withdrawn"), study(None, 4, "Completed")],
        [study("NCT3", 1, "Completed"), study("NCT2", 2, "Completed")],
    ]
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    warehouse = Warehouse(spark, root=os.path.join(scratch_dir, "wh"), layers={"curated": "streamed_curated"})

    def start():
        return start_curation_stream(warehouse, inbox, checkpoint)

    def current():
        return warehouse.table("curated", "clinical_studies_main_current")

    query = start()
    for index, batch in enumerate(batches):
        if index == 2:
            query.stop()
            query = start()
        _drop(spark, batch, schema, inbox, index)
        query.processAllAvailable()
    query.stop()
    everything = spark.createDataFrame([r for b in batches for r in b], schema)
    expected = curate_table(model_table(everything, "clinical_studies_main"), "clinical_studies_main")
    assert _rows(current()) == _rows(expected)

    # A stream that starts over counts its batches from 0 again and reads every file anew.
    _drop(spark, [study("NCT4", 8, "Completed")], schema, inbox, len(batches))
    query = start_curation_stream(warehouse, inbox, os.path.join(scratch_dir, "fresh"))
    query.processAllAvailable()
    query.stop()
    found = {r["nct_number"]: r["serialid"] for r in current().collect()}
    assert found == {r["nct_number"]: r["serialid"] for r in expected.collect()} | {"NCT4": 8}


def test_staging_stream_reads_csv_extracts_with_multiline_fields(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    header = "nct_number,facility_name,facility_city,facility_state,facility_zip,facility_country,serialid,source_serialid\n"
    # Made-up site rows; the second file holds a quoted line break and a leading-zero ZIP.
    files = [
        header + "NCT1,Site A,Lyon,,01234,France,1,11\n",
        header + 'NCT2,"Site\nB",Boston,Massachusetts,02115,United States,2,12\nNCT2,"Site\nB",Boston,Massachusetts,02115,United States,2,12\n',
    ]
    staging = os.path.join(scratch_dir, "staging")
    checkpoint = os.path.join(scratch_dir, "checkpoint")

    def start():
        return start_staging_stream(spark, inbox, staging, checkpoint, "locations", file_format="csv")

    query = start()
    for index, text in enumerate(files):
        if index == 1:
            query.stop()
            query = start()
        hidden = os.path.join(inbox, f".incoming-{index}")
        with open(hidden, "w", encoding="utf-8") as handle:
            handle.write(text)
        os.rename(hidden, os.path.join(inbox, f"extract-{index}.csv"))
        query.processAllAvailable()
    query.stop()
    rows = read_staging_output(spark, staging, "locations").orderBy("serialid").collect()
    assert [r.facility_name for r in rows] == ["Site A", "Site\nB", "Site\nB"]
    assert rows[0].facility_zip == "01234"


def test_stored_views_show_merged_studies(spark, scratch_dir):
    layers = {layer: f"{layer}_seen" for layer in ("curated", "reporting")}
    warehouse = Warehouse(spark, root=os.path.join(scratch_dir, "wh"), layers=layers)
    columns = staged_schema("clinical_studies_main")

    def studies(*rows):
        staged = [tuple({"nct_number": k, "overall_status": status, "serialid": n}.get(c) for c in columns.names) for k, status, n in rows]
        return model_table(spark.createDataFrame(staged, columns), "clinical_studies_main")

    partners = spark.createDataFrame([(k, None, "NIH", i, i) for i, k in enumerate(("N1", "N2", "N3"))], staged_schema("collaborators"))
    write_curated(warehouse, {"clinical_studies_main": studies(("N1", "Completed", 5), ("N2", "Completed", 6)), "collaborators": model_table(partners, "collaborators")})
    view = views.publish_view(warehouse, "v_completed_cases")
    assert _rows(view) == Counter([("NIH", 2)])
    MergedTable(warehouse, "clinical_studies_main").merge(studies(("N3", "Completed", 7), ("N2", "Terminated", 1), ("N1", "Terminated", 9)))
    assert _rows(spark.table("reporting_seen.v_completed_cases")) == Counter([("NIH", 2)])
    MergedTable(warehouse, "clinical_studies_main").merge(studies(("N3", "Terminated", 3)))
    assert _rows(spark.table("reporting_seen.v_completed_cases")) == Counter([("NIH", 1)])
