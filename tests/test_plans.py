"""Physical-plan checks: the plans Spark picks must stay scalable."""

from __future__ import annotations

import contextlib
import io
import re

from trialspark.jobs import analytics, reports
from trialspark.jobs.common import curated


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_reports_stay_in_the_jvm(spark, sf001):
    for name in ("completed_by_collaborator_class", "gender_by_sponsor_class", "compare_status_share", "drug_studies"):
        text = plan_text(getattr(reports, name)(spark, sf001))
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_curation_limits_each_key_before_the_shuffle(spark, sf001):
    text = plan_text(curated(spark, sf001, "locations"))
    assert len(re.findall(r"^\(\d+\) Exchange", text, flags=re.M)) == 1
    assert "WindowGroupLimit" in text
    first_limit = text.index("WindowGroupLimit")
    first_exchange = text.index("Exchange")
    assert first_limit < first_exchange or text.count("WindowGroupLimit") >= 2


def test_gender_crosstab_uses_one_join(spark, sf001):
    text = plan_text(reports.gender_by_sponsor_class(spark, sf001))
    joins = re.findall(r"^\(\d+\) (\w*Join)", text, flags=re.M)
    assert len(joins) == 1, joins


def test_not_in_never_becomes_a_nested_loop(spark, sf001):
    text = plan_text(reports.compare_enrollment(spark, sf001))
    assert "NestedLoopJoin" not in text
    assert "isNullAwareAntiJoin=true" not in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(reports.completed_by_collaborator_class(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas
    for schema in schemas:
        assert "brief_summary" not in schema and "eligibility_criteria" not in schema, schema


def test_site_sketch_pushes_nothing_through_python(spark, sf001):
    text = plan_text(analytics.approx_distinct_facilities_by_country(spark, sf001))
    assert "EvalPython" not in text
    assert "HashAggregate" in text or "ObjectHashAggregate" in text


def test_curated_catalog_tables_join_without_a_shuffle(spark, sf001, scratch_dir):
    from trialspark.plans import reports as report_plans
    from trialspark.plans.refresh import refresh_registry
    from trialspark.sources.catalog import Warehouse
    from trialspark.sources.staging import read_all_staged

    layers = {"staging": "b_staging", "modeled": "b_modeled", "curated": "b_curated"}
    warehouse = Warehouse(spark, root=scratch_dir, layers=layers)
    refresh_registry(warehouse, read_all_staged(spark, sf001)).collect()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = report_plans.completed_by_collaborator_class(
            warehouse.table("curated", "clinical_studies_main"), warehouse.table("curated", "collaborators")
        )
        text = plan_text(report)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    join_part = text[text.index("SortMergeJoin") :]
    assert "Bucketed: true" in text
    assert "Exchange hashpartitioning(nct_number" not in join_part


def test_report_join_reuses_the_curation_shuffles(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(reports.completed_by_collaborator_class(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in text
    hashed = re.findall(r"Arguments: hashpartitioning\(nct_number#\d+, \d+\)", text)
    assert len(hashed) == 2, hashed
