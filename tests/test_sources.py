"""CSV extracts and the table catalog on small hand-made inputs."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from trialspark.sources import csv_files
from trialspark.sources.catalog import Warehouse
from trialspark.sources.csv_files import load_csv_extract, read_csv_extract, write_csv_extract
from trialspark.tables import staged_schema

# Made-up site rows for the tests: a quoted line break, doubled quotes, commas,
# accents, surrounding spaces, a ZIP with a leading zero and empty fields.
SITES_CSV = (
    "nct_number,facility_name,facility_city,facility_state,facility_zip,facility_country,serialid,source_serialid\n"
    'NCT00000001,"Clinique ""Saint-Éloi"", aile B",Lyon,,01234,France,1,11\n'
    'NCT00000001,"Two-line\nsite name",Paris,,75001,France,2,12\n'
    'NCT00000002," spaced  name ",Houston,Texas,02115,United States,3,13\n'
    ",,,,,,4,14\n"
)

RESULTS_CSV = (
    "nct_number,type,title,description,time_frame,safety_issue,posting_date,results_population,serialid,source_serialid\n"
    "NCT1,Primary,A,,1 year,true,2020-01-01,,1,1\n"
    "NCT2,Primary,B,,1 year,false,2020-01-01,,2,2\n"
    "NCT3,Primary,C,,1 year,,2020-01-01,,3,3\n"
)


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def test_awkward_csv_reads_one_row_per_record(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "with space")
    os.makedirs(folder)
    path = _write(folder, "locations.csv", SITES_CSV)
    rows = read_csv_extract(spark, path, staged_schema("locations")).orderBy("serialid").collect()
    assert len(rows) == 4
    assert rows[0]["facility_name"] == 'Clinique "Saint-Éloi", aile B'
    assert rows[0]["facility_state"] is None
    assert rows[0]["facility_zip"] == "01234"
    assert rows[1]["facility_name"] == "Two-line\nsite name"
    assert rows[2]["facility_name"] == " spaced  name "
    assert rows[3]["nct_number"] is None


def test_boolean_flags_read_true_false_and_null(spark, scratch_dir):
    path = _write(scratch_dir, "results.csv", RESULTS_CSV)
    flags = dict(read_csv_extract(spark, path, staged_schema("clinical_results")).select("nct_number", "safety_issue").collect())
    assert flags == {"NCT1": True, "NCT2": False, "NCT3": None}


def test_csv_round_trip_keeps_text_byte_for_byte(spark, scratch_dir):
    path = _write(scratch_dir, "locations.csv", SITES_CSV)
    given = read_csv_extract(spark, path, staged_schema("locations"))
    out = os.path.join(scratch_dir, "again")
    write_csv_extract(given.coalesce(1), out)
    back = read_csv_extract(spark, out, staged_schema("locations"))
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, given.collect()))


def test_append_doubles_and_replace_does_not(spark, scratch_dir):
    path = _write(scratch_dir, "locations.csv", SITES_CSV)
    warehouse = Warehouse(spark, root=os.path.join(scratch_dir, "wh"), layers={"staging": "csv_staging"})
    assert load_csv_extract(warehouse, "locations", path).count() == 4
    assert load_csv_extract(warehouse, "locations", path).count() == 4
    assert load_csv_extract(warehouse, "locations", path, append=True).count() == 8


def test_create_table_as_fails_when_the_table_exists(spark, scratch_dir):
    warehouse = Warehouse(spark, root=scratch_dir, layers={"modeled": "cta_modeled"})
    df = spark.createDataFrame([("NCT1",)], "nct_number string")
    warehouse.create(df, "modeled", "t")
    with pytest.raises(ValueError):
        warehouse.create(df, "modeled", "t")


def test_replace_can_rebuild_a_table_from_itself(spark, scratch_dir):
    warehouse = Warehouse(spark, root=scratch_dir, layers={"curated": "self_curated"})
    warehouse.replace(spark.createDataFrame([(1,), (2,)], "n bigint"), "curated", "t")
    current = warehouse.table("curated", "t")
    rebuilt = warehouse.replace(current.where("n > 1"), "curated", "t")
    assert [r.n for r in rebuilt.collect()] == [2]


def test_typed_sink_casts_by_name(spark, scratch_dir):
    warehouse = Warehouse(spark, root=scratch_dir, layers={"curated": "typed_curated"})
    df = spark.createDataFrame([(7, "NCT1")], "serialid int, nct_number string")
    schema = staged_schema("collaborators")
    out = warehouse.replace(
        df.selectExpr("nct_number", "NULL AS collaborator_agency", "NULL AS collaborator_agency_class", "serialid", "serialid AS source_serialid"),
        "curated",
        "collaborators",
        schema=schema,
    )
    assert [f.simpleString() for f in out.schema.fields] == [f.simpleString() for f in schema.fields]


def test_record_dumps_are_json_lines(spark, scratch_dir):
    warehouse = Warehouse(spark, root=scratch_dir)
    df = spark.createDataFrame([("NCT1", 1)], "nct_number string, serialid bigint")
    path = warehouse.dump_records(df, "curated", "t", "before")
    lines = [r.value for r in spark.read.text(path).collect()]
    assert lines == ['{"nct_number":"NCT1","serialid":1}']


def test_failed_bucketed_write_keeps_the_old_table(spark, scratch_dir):
    warehouse = Warehouse(spark, root=scratch_dir, layers={"curated": "safe_curated"})
    good = spark.createDataFrame([("NCT1", 1)], "nct_number string, serialid bigint")
    warehouse.replace(good, "curated", "t", bucket_by="nct_number")
    # A made-up failing row: the write raises while the new version is produced.
    bad = good.select("nct_number", F.raise_error(F.lit("boom")).cast("bigint").alias("serialid"))
    with pytest.raises(Exception):
        warehouse.replace(bad, "curated", "t", bucket_by="nct_number")
    assert [tuple(r) for r in warehouse.table("curated", "t").collect()] == [("NCT1", 1)]
    replaced = warehouse.replace(good.withColumn("serialid", F.lit(2).cast("bigint")), "curated", "t", bucket_by="nct_number")
    assert [tuple(r) for r in replaced.collect()] == [("NCT1", 2)]
    assert [t.name for t in spark.catalog.listTables("safe_curated") if t.name.startswith("t__")] == []


SHORT_SCHEMA = StructType([StructField("nct_number", StringType()), StructField("serialid", LongType())])


def test_csv_columns_are_found_by_header_in_any_order(spark, scratch_dir):
    path = _write(scratch_dir, "short.csv", "serialid,extra,NCT\n7,x,NCT1\n")
    rows = read_csv_extract(spark, path, SHORT_SCHEMA, renames={"NCT": "nct_number"}).collect()
    assert [tuple(r) for r in rows] == [("NCT1", 7)]
    with pytest.raises(ValueError, match="nct_number"):
        read_csv_extract(spark, path, SHORT_SCHEMA)


@pytest.fixture()
def tiny_parts(spark, monkeypatch):
    """Every file is read in parts of 64 bytes, which cut records anywhere."""
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 0)
    changed = {"spark.sql.files.maxPartitionBytes": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name in changed:
        spark.conf.unset(name)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_file_with_records_over_many_lines_is_read_by_many_tasks(spark, scratch_dir, tiny_parts, line_end):
    # Made-up texts: line breaks, quotes and commas, from empty to several parts long.
    texts = ['a "b",\n\n' * (i % 30) + "é" * (i % 3) for i in range(200)]
    fields = ['"' + text.replace('"', '""').replace("\n", line_end) + '"' for text in texts]
    lines = ["nct_number,serialid", *(f"{field},{i}" for i, field in enumerate(fields)), ""]
    path = os.path.join(scratch_dir, "long.csv")
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(line_end.join(lines))
    rows = read_csv_extract(spark, path, SHORT_SCHEMA)
    assert {r.serialid: r.nct_number for r in rows.collect()} == {i: text or None for i, text in enumerate(texts)}
    tasks = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 200 and len(tasks) > 1


def test_files_of_one_folder_with_different_headers_fail_the_read(spark, scratch_dir, tiny_parts):
    _write(scratch_dir, "a.csv", "nct_number,serialid\nNCT1,1\n")
    _write(scratch_dir, "b.csv", "NCT_NUMBER,serialid\nNCT2,2\n")
    assert read_csv_extract(spark, scratch_dir, SHORT_SCHEMA).count() == 2
    _write(scratch_dir, "c.csv", "serialid,nct_number\n3,NCT3\n")
    with pytest.raises(Exception, match="different headers"):
        read_csv_extract(spark, scratch_dir, SHORT_SCHEMA).collect()


def test_a_stray_quote_that_hides_the_end_of_a_record_fails_the_read(spark, scratch_dir, tiny_parts):
    path = _write(scratch_dir, "stray.csv", 'nct_number,serialid\n5" pipe,1\nNCT2,2\n6" pipe,3\n')
    with pytest.raises(Exception, match="quote inside an unquoted field"):
        read_csv_extract(spark, path, SHORT_SCHEMA).collect()


def test_a_csv_value_of_the_wrong_type_fails_the_read(spark, scratch_dir):
    path = _write(scratch_dir, "bad.csv", "nct_number,serialid\nNCT1,oops\n")
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        read_csv_extract(spark, path, SHORT_SCHEMA).collect()


def test_rows_appended_to_a_bucketed_table_can_be_read(spark, scratch_dir):
    warehouse = Warehouse(spark, root=os.path.join(scratch_dir, "wh"), layers={"curated": "bucketed_append"})
    rows = spark.createDataFrame([("NCT1", 1), ("NCT2", 2)], SHORT_SCHEMA)
    warehouse.replace(rows, "curated", "t", bucket_by="nct_number")
    both = warehouse.append(rows, "curated", "t")
    assert both.groupBy("nct_number").count().where("count = 2").count() == 2
