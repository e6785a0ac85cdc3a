"""Analytics jobs: site rankings, phase outcomes, trends, cohort checks, sketches,
collaboration networks and the termination model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.jobs.common import curated, staged
from trialspark.operators import components, termination
from trialspark.operators.matching import similar_names
from trialspark.plans import analytics, overviews, timelines, track_records

STUDIES = "clinical_studies_main"


def sites_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Site records and distinct studies per staged site country."""
    return analytics.sites_by_country(staged(spark, folder, "locations"))


def termination_rate_by_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Completed, terminated and withdrawn curated studies per phase, and the terminated share."""
    return analytics.termination_rate_by_phase(curated(spark, folder, STUDIES))


def studies_by_start_year_and_class(spark: SparkSession, folder: str) -> DataFrame:
    """Curated studies per start year and sponsor class, with the class's share of the year."""
    return analytics.studies_by_start_year_and_class(curated(spark, folder, STUDIES))


def cohort_condition_prior_treatment(spark: SparkSession, folder: str) -> DataFrame:
    """For each cohort trial in the registry: did its condition already have an earlier completed drug study?"""
    return analytics.cohort_condition_prior_treatment(
        curated(spark, folder, STUDIES),
        curated(spark, folder, "interventions"),
        curated(spark, folder, "cohort_trials"),
    )


def sponsor_prior_treatment_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort sponsor: share of its registry-listed trials whose condition was already treated."""
    return analytics.sponsor_prior_treatment_share(
        curated(spark, folder, STUDIES),
        curated(spark, folder, "interventions"),
        curated(spark, folder, "cohort_trials"),
    )


def prior_treatment_by_sponsor_class(spark: SparkSession, folder: str) -> DataFrame:
    """Per sponsor class: share of drug studies whose condition was already treated."""
    return analytics.prior_treatment_by_sponsor_class(
        curated(spark, folder, STUDIES), curated(spark, folder, "interventions")
    )


def prior_treatment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per start year, large-company versus other drug studies and the share targeting already-treated conditions."""
    return analytics.prior_treatment_trend(
        curated(spark, folder, STUDIES),
        curated(spark, folder, "interventions"),
        curated(spark, folder, "cohort_trials"),
    )


def sponsor_condition_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort sponsor: trials, distinct conditions and the top condition's share."""
    return analytics.sponsor_condition_concentration(curated(spark, folder, "cohort_trials"))


def duration_by_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days from start to completion of curated studies per phase."""
    return analytics.duration_by_phase(curated(spark, folder, STUDIES))


def reconcile_cohort_status(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cohort listings whose status differs from the curated registry status."""
    return analytics.reconcile_cohort_status(staged(spark, folder, "cohort_trials"), curated(spark, folder, STUDIES))


def approx_distinct_facilities_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched distinct facility names (within a few percent) and exact rows per site country."""
    return analytics.approx_distinct_facilities_by_country(staged(spark, folder, "locations"))


def approx_enrollment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched median, 90th and 99th percentile enrollment per study status."""
    return analytics.approx_enrollment_quantiles(curated(spark, folder, STUDIES))


def collaborator_components(spark: SparkSession, folder: str) -> DataFrame:
    """Organizations grouped into collaboration networks linked by shared studies."""
    return components.collaborator_components(curated(spark, folder, STUDIES), staged(spark, folder, "collaborators"))


def predict_termination(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest probability that a held-out labelled study ends terminated rather than completed."""
    return termination.predict_termination(
        curated(spark, folder, STUDIES),
        curated(spark, folder, "interventions"),
        curated(spark, folder, "collaborators"),
        curated(spark, folder, "locations"),
        curated(spark, folder, "arm_groups"),
    )


def drug_innovation_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Drugs tested per start year, and how many of them for the first time, by large companies and overall."""
    return track_records.drug_innovation_trend(
        curated(spark, folder, STUDIES),
        staged(spark, folder, "interventions"),
        curated(spark, folder, "cohort_trials"),
    )


def organization_track_record(spark: SparkSession, folder: str) -> DataFrame:
    """Completed and terminated studies per sponsor or collaborator, its spellings merged."""
    return track_records.organization_track_record(curated(spark, folder, STUDIES), staged(spark, folder, "collaborators"))


def location_success(spark: SparkSession, folder: str) -> DataFrame:
    """How often studies complete, by the city of their sites."""
    return track_records.location_success(curated(spark, folder, STUDIES), staged(spark, folder, "locations"))


def unreported_results(spark: SparkSession, folder: str) -> DataFrame:
    """Completed studies with neither posted nor published results, per completion year and sponsor class."""
    return track_records.unreported_results(
        curated(spark, folder, STUDIES),
        staged(spark, folder, "clinical_results"),
        staged(spark, folder, "results_reference"),
    )


def list_study_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """What changed between successive listings of the same study, one row per changed column."""
    return overviews.study_revisions(staged(spark, folder, STUDIES))


def country_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """How often studies drop each country, against those with sites there."""
    return track_records.country_withdrawals(
        staged(spark, folder, "removed_trial_location_countries"), staged(spark, folder, "locations")
    )


def research_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """How much each condition is studied, by large companies and overall, with its completed drug studies."""
    return track_records.research_gaps(
        curated(spark, folder, STUDIES), staged(spark, folder, "interventions"), curated(spark, folder, "cohort_trials")
    )


def site_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Studies and site records per city, state and country and overall, each study once a row."""
    return track_records.site_subtotals(staged(spark, folder, "locations"))


def sponsor_record_at_start(spark: SparkSession, folder: str) -> DataFrame:
    """Each study with the studies that its lead sponsor had completed and terminated when it started."""
    return track_records.sponsor_record_at_start(curated(spark, folder, STUDIES))


def time_to_termination(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated share of studies that escape termination up to each day after the start, per phase."""
    return timelines.time_to_termination(curated(spark, folder, STUDIES))


def trials_running_at_once(spark: SparkSession, folder: str) -> DataFrame:
    """The most studies that each sponsor runs on one day for one condition."""
    return timelines.trials_running_at_once(curated(spark, folder, STUDIES))


#: Every column that names an organization.
ORGANIZATION_COLUMNS = (
    (STUDIES, "lead_sponsor_agency"),
    (STUDIES, "overall_official_affiliation"),
    ("collaborators", "collaborator_agency"),
    ("responsible_parties", "organization"),
    ("responsible_parties", "investigator_affiliation"),
    ("cohort_trials", "sponsor"),
)


def match_organizations(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of organization names that probably mean the same organization."""
    names = [staged(spark, folder, table).select(F.col(column).alias("name")) for table, column in ORGANIZATION_COLUMNS]
    return similar_names(reduce(DataFrame.unionByName, names), least=0.7)
