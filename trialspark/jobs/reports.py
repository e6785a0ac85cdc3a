"""Report jobs: each takes ``(spark, folder)`` and returns the report's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialspark.jobs.common import curated
from trialspark.plans import cross_dataset, reports

STUDIES = "clinical_studies_main"


def completed_by_collaborator_class(spark: SparkSession, folder: str) -> DataFrame:
    """Completed studies per collaborator agency class."""
    return reports.completed_by_collaborator_class(
        curated(spark, folder, STUDIES), curated(spark, folder, "collaborators")
    )


def terminated_by_collaborator_class(spark: SparkSession, folder: str) -> DataFrame:
    """Terminated studies per collaborator agency class."""
    return reports.terminated_by_collaborator_class(
        curated(spark, folder, STUDIES), curated(spark, folder, "collaborators")
    )


def large_trial_interventions(spark: SparkSession, folder: str) -> DataFrame:
    """Interventions per type among studies enrolling over 1000."""
    return reports.large_trial_interventions(
        curated(spark, folder, STUDIES), curated(spark, folder, "interventions")
    )


def safety_issues_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Results flagged as safety issues per type."""
    return reports.safety_issues_by_type(curated(spark, folder, "clinical_results"))


def non_safety_issues_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Results not flagged as safety issues per type."""
    return reports.non_safety_issues_by_type(curated(spark, folder, "clinical_results"))


def female_only_by_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Female-only studies per phase."""
    return reports.female_only_by_phase(curated(spark, folder, STUDIES), curated(spark, folder, "eligibility"))


def drug_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Studies whose curated intervention is a drug."""
    return reports.drug_studies(curated(spark, folder, STUDIES), curated(spark, folder, "interventions"))


def below_average_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """Studies of interventions enrolling below the mean enrollment."""
    return reports.below_average_enrollment(
        curated(spark, folder, STUDIES), curated(spark, folder, "interventions")
    )


def safety_in_both_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Studies flagged for safety in both primary and secondary outcomes."""
    return reports.safety_in_both_outcomes(
        curated(spark, folder, STUDIES),
        curated(spark, folder, "primary_outcomes"),
        curated(spark, folder, "secondary_outcomes"),
    )


def gender_by_sponsor_class(spark: SparkSession, folder: str) -> DataFrame:
    """Sponsor class by eligibility gender crosstab."""
    return reports.gender_by_sponsor_class(
        curated(spark, folder, STUDIES), curated(spark, folder, "eligibility")
    )


def compare_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """Registry against cohort enrollment figures."""
    return cross_dataset.compare_enrollment(
        curated(spark, folder, STUDIES), curated(spark, folder, "cohort_trials")
    )


def compare_status_share(spark: SparkSession, folder: str) -> DataFrame:
    """Registry against cohort status shares."""
    return cross_dataset.compare_status_share(
        curated(spark, folder, STUDIES), curated(spark, folder, "cohort_trials")
    )


def compare_top_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Registry against cohort counts of the cohort's top conditions."""
    return cross_dataset.compare_top_conditions(
        curated(spark, folder, STUDIES), curated(spark, folder, "cohort_trials")
    )
