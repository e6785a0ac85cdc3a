"""Publishing jobs: the full refresh and the persistent reporting views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialspark.jobs.common import curated, modeled, staged
from trialspark.plans import overviews, quarantine, refresh, views
from trialspark.sources.catalog import Warehouse, new_version
from trialspark.sources.staging import read_all_staged
from trialspark.tables import CHILD_TABLES, SUPPLEMENTS


def refresh_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's twelve extracts as staging, then rebuild modeled and curated layers."""
    return refresh.refresh_registry(Warehouse(spark), read_all_staged(spark, folder))


def freeze_release(spark: SparkSession, folder: str, release: str | None = None) -> DataFrame:
    """Keep the modeled tables as a release under a name of its own, by default the time of writing."""
    name = release or new_version().replace("-", "_")
    return refresh.freeze_release(Warehouse(spark), name, read_all_staged(spark, folder))


def quarantine_orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Divide every staged child table into checked rows and rows of no registered study; list the latter."""
    children = {table: staged(spark, folder, table) for table in CHILD_TABLES + SUPPLEMENTS}
    return quarantine.quarantine_orphans(Warehouse(spark), staged(spark, folder, "clinical_studies_main"), children)


def summarize_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``reporting.study_overview``: each study with counts of all its sites, arms, outcomes and results."""
    children = {table: staged(spark, folder, table) for table in overviews.COUNTED_AS}
    overview = overviews.summarize_studies(curated(spark, folder, "clinical_studies_main"), children)
    return Warehouse(spark).replace(overview, "reporting", "study_overview")


def build_publication_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``reporting.publication_catalogue``: every cited publication once, with the studies citing it."""
    catalogue = overviews.publication_catalogue(
        staged(spark, folder, "study_references"), staged(spark, folder, "results_reference")
    )
    return Warehouse(spark).replace(catalogue, "reporting", "publication_catalogue")


def _publish(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Write the curated tables a view reads, then create or replace the view."""
    warehouse = Warehouse(spark)
    refresh.write_curated(warehouse, {t: modeled(spark, folder, t) for t in views.VIEWS[name][1]})
    return views.publish_view(warehouse, name)


def v_completed_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Stored view of completed studies per collaborator class over the curated catalog tables."""
    return _publish(spark, folder, "v_completed_cases")


def v_terminated_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Stored view of terminated studies per collaborator class over the curated catalog tables."""
    return _publish(spark, folder, "v_terminated_cases")


def v_eligibility_gender_count(spark: SparkSession, folder: str) -> DataFrame:
    """Stored view of the sponsor class by eligibility gender crosstab."""
    return _publish(spark, folder, "v_eligibility_gender_count")


def v_avg_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """Stored view of registry against cohort enrollment figures."""
    return _publish(spark, folder, "v_avg_enrollment")


def v_status(spark: SparkSession, folder: str) -> DataFrame:
    """Stored view of registry against cohort status shares."""
    return _publish(spark, folder, "v_status")


def v_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored view of the cohort's top conditions in the cohort and the registry."""
    return _publish(spark, folder, "v_conditions")
