"""Preview and listing jobs: staged previews and modeled join listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialspark.jobs.common import modeled, staged
from trialspark.plans import previews

STUDIES = "clinical_studies_main"


def preview_experimental_arms(spark: SparkSession, folder: str) -> DataFrame:
    """First ten staged experimental arms by registry number."""
    return previews.preview_experimental_arms(staged(spark, folder, "arm_groups"))


def preview_secondary_safety_results(spark: SparkSession, folder: str) -> DataFrame:
    """First ten staged secondary results flagged as safety issues (type, title, time frame)."""
    return previews.preview_secondary_safety_results(staged(spark, folder, "clinical_results"))


def preview_terminated_condition(spark: SparkSession, folder: str) -> DataFrame:
    """First ten staged terminated HIV Infections studies with enrollment and eligibility fields."""
    return previews.preview_terminated_condition(staged(spark, folder, STUDIES))


def preview_federal_collaborators(spark: SparkSession, folder: str) -> DataFrame:
    """First ten staged collaborators of the U.S. federal class."""
    return previews.preview_federal_collaborators(staged(spark, folder, "collaborators"))


def preview_contacts_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """First ten staged contacts whose last name is an organization's name."""
    return previews.preview_contacts_by_name(staged(spark, folder, "contacts"))


def preview_placebo_drugs(spark: SparkSession, folder: str) -> DataFrame:
    """First ten staged placebo drug interventions."""
    return previews.preview_placebo_drugs(staged(spark, folder, "interventions"))


def preview_city_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """First ten staged Houston facilities (name and city)."""
    return previews.preview_city_facilities(staged(spark, folder, "locations"))


def preview_other_adverse_events(spark: SparkSession, folder: str) -> DataFrame:
    """First ten staged other outcomes measuring adverse events, flagged as safety issues."""
    return previews.preview_outcome_safety(staged(spark, folder, "other_outcomes"), "Adverse events")


def preview_primary_safety(spark: SparkSession, folder: str) -> DataFrame:
    """First ten staged primary outcomes measuring safety, flagged as safety issues."""
    return previews.preview_outcome_safety(staged(spark, folder, "primary_outcomes"), "Safety")


def preview_secondary_adverse_events(spark: SparkSession, folder: str) -> DataFrame:
    """First ten staged secondary outcomes measuring adverse events, flagged as safety issues."""
    return previews.preview_outcome_safety(staged(spark, folder, "secondary_outcomes"), "Adverse events")


def preview_investigators(spark: SparkSession, folder: str) -> DataFrame:
    """First ten staged principal investigators of one affiliation."""
    return previews.preview_investigators(staged(spark, folder, "responsible_parties"))


def preview_sponsor_trials(spark: SparkSession, folder: str) -> DataFrame:
    """First five staged cohort trials of one sponsor."""
    return previews.preview_sponsor_trials(staged(spark, folder, "cohort_trials"))


def preview_earliest_completed(spark: SparkSession, folder: str) -> DataFrame:
    """Five earliest-starting completed staged cohort trials."""
    return previews.preview_earliest_completed(staged(spark, folder, "cohort_trials"))


def preview_country(spark: SparkSession, folder: str) -> DataFrame:
    """First ten studies whose site-country list is exactly China."""
    return previews.preview_country(staged(spark, folder, "locations"))


def preview_removed_country(spark: SparkSession, folder: str) -> DataFrame:
    """First ten studies that dropped the United Kingdom and no other country."""
    return previews.preview_removed_country(staged(spark, folder, "removed_trial_location_countries"))


def preview_unpublished(spark: SparkSession, folder: str) -> DataFrame:
    """First ten staged study citations that say the study has not been published."""
    return previews.preview_unpublished(staged(spark, folder, "study_references"))


def preview_by_pmid(spark: SparkSession, folder: str) -> DataFrame:
    """First ten staged results citations of one PubMed article."""
    return previews.preview_by_pmid(staged(spark, folder, "results_reference"))


def list_experimental_arm_sponsors(spark: SparkSession, folder: str) -> DataFrame:
    """First twelve experimental arms (modeled) with their study's sponsor and official."""
    return previews.list_experimental_arm_sponsors(modeled(spark, folder, STUDIES), modeled(spark, folder, "arm_groups"))


def list_drug_sponsors(spark: SparkSession, folder: str) -> DataFrame:
    """First twelve drug interventions (modeled) with their study's sponsor and official."""
    return previews.list_drug_sponsors(modeled(spark, folder, STUDIES), modeled(spark, folder, "interventions"))


def list_primary_safety_sponsors(spark: SparkSession, folder: str) -> DataFrame:
    """First twelve safety-flagged primary outcomes (modeled) with their study's sponsor."""
    return previews.list_safety_sponsors(modeled(spark, folder, STUDIES), modeled(spark, folder, "primary_outcomes"))


def list_secondary_safety_sponsors(spark: SparkSession, folder: str) -> DataFrame:
    """First twelve safety-flagged secondary outcomes (modeled) with their study's sponsor."""
    return previews.list_safety_sponsors(modeled(spark, folder, STUDIES), modeled(spark, folder, "secondary_outcomes"))


def list_drug_collaborators(spark: SparkSession, folder: str) -> DataFrame:
    """First twelve pairs of a drug intervention and a collaborator of the same study (modeled)."""
    return previews.list_drug_collaborators(modeled(spark, folder, "interventions"), modeled(spark, folder, "collaborators"))


def list_sponsor_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """First twelve eligibility rows next to the study's sponsor-type responsible party (modeled)."""
    return previews.list_sponsor_eligibility(modeled(spark, folder, "eligibility"), modeled(spark, folder, "responsible_parties"))
