"""Full refresh and stored views: counts, reruns, and views that follow their tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from trialspark.operators.modeling import model_table
from trialspark.plans import refresh, reports, views
from trialspark.sources.catalog import Warehouse
from trialspark.sources.staging import read_all_staged
from trialspark.tables import CURATED_TABLES, MODELED, MODELED_TABLES, STAGED_TABLES


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_refresh_writes_three_layers_and_reruns_identically(spark, sf0001, scratch_dir):
    warehouse = Warehouse(spark, root=scratch_dir, layers={"staging": "r_staging", "modeled": "r_modeled", "curated": "r_curated"})
    extracts = read_all_staged(spark, sf0001)
    first = {(r.layer, r.table_name): r for r in refresh.refresh_registry(warehouse, extracts).collect()}
    assert len(first) == len(STAGED_TABLES) + len(MODELED_TABLES) + len(CURATED_TABLES) == 39
    for name in MODELED_TABLES:
        assert first[("modeled", name)].row_count == first[("staging", MODELED[name].source)].row_count
    for name in CURATED_TABLES:
        row = first[("curated", name)]
        assert row.null_keys in (0, 1)
        assert row.row_count == row.distinct_keys + row.null_keys
    tables_before = {name: _rows(warehouse.table("curated", name)) for name in CURATED_TABLES}
    second = {(r.layer, r.table_name): r for r in refresh.refresh_registry(warehouse, extracts).collect()}
    assert second == first
    for name in CURATED_TABLES:
        assert _rows(warehouse.table("curated", name)) == tables_before[name]


def test_refresh_fails_on_unparsable_date(spark, sf0001, scratch_dir):
    warehouse = Warehouse(spark, root=scratch_dir, layers={"staging": "bad_staging", "modeled": "bad_modeled", "curated": "bad_curated"})
    extracts = read_all_staged(spark, sf0001)
    # A made-up malformed date planted in one study row.
    studies = extracts["clinical_studies_main"]
    first_key = studies.agg(F.min("nct_number")).first()[0]
    extracts["clinical_studies_main"] = studies.withColumn(
        "start_date", F.when(F.col("nct_number") == first_key, F.lit("not a date")).otherwise(F.col("start_date"))
    )
    with pytest.raises(Exception, match="unparsable date"):
        refresh.refresh_registry(warehouse, extracts).collect()


def test_model_table_keeps_null_dates_and_rejects_bad_text(spark):
    rows = [("NCT1", "2020-01-02"), ("NCT2", None)]
    staged = spark.createDataFrame(rows, "nct_number string, start_date string")
    out = staged.select("nct_number", F.col("start_date"))
    from trialspark.operators.modeling import strict_date

    got = dict(out.select("nct_number", strict_date("start_date").alias("d")).collect())
    assert str(got["NCT1"]) == "2020-01-02" and got["NCT2"] is None
    bad = spark.createDataFrame([("NCT3", "2020-13-45")], "nct_number string, start_date string")
    with pytest.raises(Exception):
        bad.select(strict_date("start_date")).collect()


@pytest.mark.parametrize("view", sorted(views.VIEWS))
def test_views_follow_their_tables(spark, sf0001, sf001, scratch_dir, view):
    layers = {"staging": "v_staging", "modeled": "v_modeled", "curated": f"v_curated_{view}", "reporting": f"v_reporting_{view}"}
    warehouse = Warehouse(spark, root=scratch_dir, layers=layers)
    report = {
        "v_completed_cases": lambda t: reports.completed_by_collaborator_class(t["clinical_studies_main"], t["collaborators"]),
        "v_terminated_cases": lambda t: reports.terminated_by_collaborator_class(t["clinical_studies_main"], t["collaborators"]),
        "v_eligibility_gender_count": lambda t: reports.gender_by_sponsor_class(t["clinical_studies_main"], t["eligibility"]),
    }
    from trialspark.plans import cross_dataset

    report.update(
        {
            "v_avg_enrollment": lambda t: cross_dataset.compare_enrollment(t["clinical_studies_main"], t["cohort_trials"]),
            "v_status": lambda t: cross_dataset.compare_status_share(t["clinical_studies_main"], t["cohort_trials"]),
            "v_conditions": lambda t: cross_dataset.compare_top_conditions(t["clinical_studies_main"], t["cohort_trials"]),
        }
    )
    from trialspark.operators.curation import curate_table

    results = []
    for folder in (sf0001, sf001):
        extracts = read_all_staged(spark, folder)
        for table in views.VIEWS[view][1]:
            source = extracts[MODELED[table].source]
            warehouse.replace(curate_table(model_table(source, table), table), "curated", table)
        if not results:
            shown = views.publish_view(warehouse, view)
        else:
            shown = spark.table(f"{layers['reporting']}.{view}")
        curated = {t: warehouse.table("curated", t) for t in views.VIEWS[view][1]}
        expected = report[view](curated)
        got = _rows(shown)
        assert got == _rows(expected)
        results.append(got)
    assert results[0] != results[1]
