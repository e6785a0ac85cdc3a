"""Keyed deduplication and curation: survivor choice and its laws."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trialspark.operators.curation import curate_by_natural_key, curate_table
from trialspark.operators.dedupe import dedupe_by_key, dedupe_sample

SITES = "nct_number string, facility_name string, facility_city string, facility_state string, facility_zip string, facility_country string, serialid bigint"


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_lowest_serialid_survives_whole_with_its_nulls(spark):
    rows = [
        ("NCT1", None, "Lyon", None, "01234", "France", 1),
        ("NCT1", "Site B", "Lyon", None, "01234", "France", 2),
        ("NCT1", "Site C", "Paris", None, "07000", "France", 3),
    ]
    df = spark.createDataFrame(rows, SITES)
    assert [tuple(r) for r in curate_table(df, "locations").collect()] == [rows[0]]


def test_distinct_sites_survive_with_the_natural_key(spark):
    rows = [
        ("NCT1", "Site A", "Lyon", None, "01234", "France", 1),
        ("NCT1", "Site B", "Lyon", None, "01234", "France", 2),
        ("NCT1", "Site C", "Paris", None, "07000", "France", 3),
        ("NCT1", "Site C", "Paris", None, "07000", "France", 3),
    ]
    df = spark.createDataFrame(rows, SITES)
    assert curate_table(df, "locations").count() == 1
    assert _rows(curate_by_natural_key(df, "locations")) == Counter(rows[:3])


def test_null_keys_form_one_key(spark):
    rows = [(None, "Site A", None, None, None, None, 5), (None, "Site B", None, None, None, None, 4)]
    df = spark.createDataFrame(rows, SITES)
    assert [tuple(r) for r in curate_table(df, "locations").collect()] == [rows[1]]


def test_ties_on_serialid_break_on_other_columns_nulls_last(spark):
    rows = [("NCT1", None, "b", None, None, None, 1), ("NCT1", "a", "c", None, None, None, 1)]
    df = spark.createDataFrame(rows, SITES)
    assert [tuple(r) for r in curate_table(df, "locations").collect()] == [rows[1]]


def test_tables_without_serialid_order_by_all_columns(spark):
    schema = "nct_number string, sponsor string, title string, start_year bigint, start_month bigint, phase string, condition string"
    rows = [("NCT1", "Zeta", "T", 2001, 1, None, "X"), ("NCT1", "Alpha", None, 2001, 1, None, "X")]
    df = spark.createDataFrame(rows, schema)
    assert [tuple(r) for r in curate_table(df, "cohort_trials").collect()] == [rows[1]]


def test_dedupe_sample_limits_before_deduplicating(spark):
    rows = [("NCT2", "x", None, None, None, None, 1)] + [("NCT1", f"s{i}", None, None, None, None, i + 10) for i in range(5)]
    df = spark.createDataFrame(rows, SITES)
    out = dedupe_sample(df, 3, order_by=["serialid"])
    assert [tuple(r) for r in out.collect()] == [("NCT1", "s0", None, None, None, None, 10)]


site_rows = st.lists(
    st.tuples(
        st.sampled_from(["NCT1", "NCT2", "NCT3", None]),
        st.sampled_from(["A", "B", "a ", None]),
        st.sampled_from(["Lyon", None]),
        st.integers(min_value=1, max_value=6),
    ),
    min_size=0,
    max_size=30,
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=site_rows, partitions=st.integers(min_value=1, max_value=5))
def test_curation_laws(spark, rows, partitions):
    # Rows sharing a serialid are copies, as the extracts guarantee.
    by_serial = {}
    for key, name, city, serial in rows:
        by_serial.setdefault(serial, (key, name, city, None, None, None, serial))
    data = [by_serial[serial] for _, _, _, serial in rows]
    df = spark.createDataFrame(data, SITES)
    once = curate_table(df, "locations")
    got = _rows(once)
    keys = {r[0] for r in data}
    assert sum(got.values()) == len(keys)
    assert {r[0] for r in got} == keys
    assert all(r in Counter(data) for r in got)
    assert _rows(curate_table(once, "locations")) == got
    assert _rows(curate_table(df.repartition(partitions), "locations")) == got
    for key in keys:
        candidates = [r for r in data if r[0] == key]
        best = min(candidates, key=lambda r: r[6])
        assert best in got


def test_dedupe_by_key_default_order_uses_all_columns(spark):
    df = spark.createDataFrame([("k", 2, "b"), ("k", 1, "z"), ("k", 1, "a")], "k string, n int, s string")
    assert [tuple(r) for r in dedupe_by_key(df, ["k"]).collect()] == [("k", 1, "a")]
    assert dedupe_by_key(df.where(F.lit(False)), ["k"]).count() == 0


def test_curation_with_a_key_holding_a_third_of_the_rows(spark):
    rows = spark.range(60000).select(
        F.when(F.col("id") % 3 == 0, F.lit("NCT00010000")).otherwise(F.format_string("NCT1%07d", F.col("id"))).alias("nct_number"),
        F.format_string("Site %d", F.col("id") % 97).alias("facility_name"),
        F.lit(None).cast("string").alias("facility_city"),
        F.lit(None).cast("string").alias("facility_state"),
        F.lit(None).cast("string").alias("facility_zip"),
        F.lit("United States").alias("facility_country"),
        (F.lit(100000) - F.col("id")).alias("serialid"),
    ).repartition(16)
    out = curate_table(rows, "locations")
    hot = out.where(F.col("nct_number") == "NCT00010000").collect()
    assert len(hot) == 1 and hot[0]["serialid"] == 100000 - 59997
    assert out.count() == 1 + 40000
