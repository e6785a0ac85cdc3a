"""Reports over curated tables: status, interventions, safety, eligibility.

Every input is a curated table (one row per ``nct_number``).  Joins match equal
registry numbers; null keys never match.  Text filters are exact and a null
never matches.  Grouped reports are small and come back sorted by their count;
reports returning whole study rows are left unsorted, since sorting every study
would cost a full shuffle for an order nobody relies on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.functions.aggregates import crosstab_counts
from trialspark.tables import KEY

# Sponsor classes the gender crosstab reports, and the gender value each count reads.
GENDER_CLASSES = ("Industry", "NIH", "U.S. Fed", "Other")
GENDER_CELLS = {"males_count": "Male", "females_count": "Female", "all_count": "All"}


def _count_desc(df: DataFrame, group: str, name: str) -> DataFrame:
    counted = df.groupBy(group).agg(F.count(F.lit(1)).alias(name))
    return counted.orderBy(F.desc(name), F.col(group).asc_nulls_first())


def studies_by_collaborator_class(
    studies: DataFrame, collaborators: DataFrame, status: str, count_name: str
) -> DataFrame:
    """Joined study/collaborator rows with ``overall_status = status`` per collaborator class."""
    chosen = studies.where(F.col("overall_status") == F.lit(status)).select(KEY)
    joined = chosen.join(collaborators.select(KEY, "collaborator_agency_class"), KEY)
    return _count_desc(joined, "collaborator_agency_class", count_name)


def completed_by_collaborator_class(studies: DataFrame, collaborators: DataFrame) -> DataFrame:
    """Completed studies per collaborator agency class."""
    return studies_by_collaborator_class(studies, collaborators, "Completed", "completed")


def terminated_by_collaborator_class(studies: DataFrame, collaborators: DataFrame) -> DataFrame:
    """Terminated studies per collaborator agency class."""
    return studies_by_collaborator_class(studies, collaborators, "Terminated", "terminated")


def large_trial_interventions(studies: DataFrame, interventions: DataFrame, min_enrollment: int = 1000) -> DataFrame:
    """Interventions per type among studies enrolling more than ``min_enrollment``.

    ``intervention_count`` counts non-null types (0 for the null group); a type
    is kept only when more than one of its rows has an arm group label.
    """
    large = studies.where(F.col("enrollment") > F.lit(min_enrollment)).select(KEY)
    joined = large.join(interventions.select(KEY, "intervention_type", "arm_group_label"), KEY)
    counted = joined.groupBy("intervention_type").agg(
        F.count("intervention_type").alias("intervention_count"),
        F.count("arm_group_label").alias("labelled_rows"),
    )
    kept = counted.where(F.col("labelled_rows") > 1).drop("labelled_rows")
    return kept.orderBy(F.desc("intervention_count"), F.col("intervention_type").asc_nulls_first())


def results_by_safety_flag(results: DataFrame, flag: bool, count_name: str) -> DataFrame:
    """Curated results per type whose ``safety_issue`` equals ``flag`` (null flags never count)."""
    return _count_desc(results.where(F.col("safety_issue") == F.lit(flag)), "type", count_name)


def safety_issues_by_type(results: DataFrame) -> DataFrame:
    """Results flagged as safety issues, per result type."""
    return results_by_safety_flag(results, True, "safety_issue")


def non_safety_issues_by_type(results: DataFrame) -> DataFrame:
    """Results flagged as not being safety issues, per result type."""
    return results_by_safety_flag(results, False, "non_safety_issue")


def female_only_by_phase(studies: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Female-only studies per phase, leaving out phase ``N/A`` and missing phases."""
    female = eligibility.where(F.col("eligibility_gender") == F.lit("Female")).select(KEY)
    phased = studies.where(F.col("phase").isNotNull() & (F.col("phase") != F.lit("N/A")))
    joined = phased.select(KEY, "phase").join(female, KEY)
    return _count_desc(joined, "phase", "female_count")


def drug_studies(studies: DataFrame, interventions: DataFrame) -> DataFrame:
    """Whole study rows whose curated intervention is a ``Drug``; each study once."""
    drugs = interventions.where(F.col("intervention_type") == F.lit("Drug")).select(KEY)
    return studies.join(drugs, KEY, "left_semi")


def below_average_enrollment(studies: DataFrame, interventions: DataFrame) -> DataFrame:
    """Study rows of each intervention whose study enrolls below the mean of all studies.

    The mean runs over every curated study with an enrollment, as a scalar
    subquery Spark evaluates once.
    """
    mean = studies.select(F.avg("enrollment")).scalar()
    joined = interventions.select(KEY).join(studies, KEY)
    return joined.where(F.col("enrollment") < mean).select(*studies.columns)


def safety_in_both_outcomes(studies: DataFrame, primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Study rows flagged for safety in both their primary and secondary outcome."""
    flagged_primary = primary.where(F.col("safety_issue") == F.lit(True)).select(KEY)
    flagged_secondary = secondary.where(F.col("safety_issue") == F.lit(True)).select(KEY)
    return studies.join(flagged_primary, KEY, "left_semi").join(flagged_secondary, KEY, "left_semi")


def gender_by_sponsor_class(studies: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Crosstab of four sponsor classes by eligibility gender, in one join.

    ``all_count`` counts gender ``All``; it is not a row total.  Empty cells are
    0, and a class without joined rows is absent.
    """
    chosen = studies.where(F.col("lead_sponsor_agency_class").isin(*GENDER_CLASSES))
    joined = chosen.select(KEY, "lead_sponsor_agency_class").join(
        eligibility.select(KEY, "eligibility_gender"), KEY
    )
    table = crosstab_counts(joined, "lead_sponsor_agency_class", "eligibility_gender", GENDER_CELLS)
    return table.orderBy("lead_sponsor_agency_class")
