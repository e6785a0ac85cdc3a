"""Previews of staged tables and listings over modeled joins.

A preview filters a staged table exactly, sorts by registry number and then by
the returned columns (nulls first), and keeps the first few rows; Spark plans it
as a top-k, where every task keeps its own best rows and only those meet in the
final merge, so the limit never forces a full sort of the table.  A listing
joins a modeled child to its study (or another child), sorts by the child's
``serialid`` and keeps twelve rows.  Where both sides hold many rows per study,
only the driving rows that can still reach the first twelve are joined, so a
study's rows are never all paired with each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark.tables import ELIGIBILITY_COLUMNS, KEY

PREVIEW_ROWS = 10
COHORT_PREVIEW_ROWS = 5
LISTING_ROWS = 12
DEFAULT_ORGANIZATION = "Altrava Pharma"
# The stock sentence a registry uses for a study without a publication.
UNPUBLISHED_CITATION = "This study has not been published in the scientific literature."

SPONSOR_COLUMNS = (
    "lead_sponsor_agency",
    "lead_sponsor_agency_class",
    "official_full_name",
    "overall_official_affiliation",
)


def top_rows(df: DataFrame, condition: Column, first: Sequence[str], columns: Sequence[str] | None, n: int) -> DataFrame:
    """Rows matching ``condition``, ordered by ``first`` then the returned columns
    (ascending, nulls first), first ``n`` kept, returned columns selected."""
    columns = list(columns or df.columns)
    order = [F.col(c).asc_nulls_first() for c in list(first) + columns]
    return df.where(condition).orderBy(*order).limit(n).select(*columns)


def _eq(column: str, value) -> Column:
    return F.col(column) == F.lit(value)


def preview_experimental_arms(arm_groups: DataFrame) -> DataFrame:
    return top_rows(arm_groups, _eq("arm_group_type", "Experimental"), [KEY], None, PREVIEW_ROWS)


def preview_secondary_safety_results(results: DataFrame) -> DataFrame:
    condition = _eq("type", "Secondary") & _eq("safety_issue", True)
    return top_rows(results, condition, [KEY], ["type", "title", "time_frame"], PREVIEW_ROWS)


def preview_terminated_condition(studies: DataFrame, condition: str = "HIV Infections") -> DataFrame:
    columns = [
        "official_title", "overall_status", "enrollment", "enrollment_type",
        "eligibility_gender", "eligibility_minimum_age", "condition", "phase",
    ]
    match = _eq("overall_status", "Terminated") & _eq("condition", condition)
    return top_rows(studies, match, [KEY], columns, PREVIEW_ROWS)


def preview_federal_collaborators(collaborators: DataFrame) -> DataFrame:
    return top_rows(collaborators, _eq("collaborator_agency_class", "U.S. Fed"), [KEY], None, PREVIEW_ROWS)


def preview_contacts_by_name(contacts: DataFrame, last_name: str = DEFAULT_ORGANIZATION) -> DataFrame:
    return top_rows(contacts, _eq("last_name", last_name), [KEY], None, PREVIEW_ROWS)


def preview_placebo_drugs(interventions: DataFrame) -> DataFrame:
    condition = _eq("intervention_type", "Drug") & _eq("intervention_name", "Placebo")
    return top_rows(interventions, condition, [KEY], None, PREVIEW_ROWS)


def preview_city_facilities(locations: DataFrame, city: str = "Houston") -> DataFrame:
    return top_rows(locations, _eq("facility_city", city), [KEY], ["facility_name", "facility_city"], PREVIEW_ROWS)


def preview_outcome_safety(outcomes: DataFrame, measure: str) -> DataFrame:
    """Outcomes with the given measure that are flagged as safety issues."""
    condition = _eq("measure", measure) & _eq("safety_issue", True)
    return top_rows(outcomes, condition, [KEY], None, PREVIEW_ROWS)


def preview_investigators(parties: DataFrame, affiliation: str = DEFAULT_ORGANIZATION) -> DataFrame:
    condition = _eq("type", "Principal Investigator") & _eq("investigator_affiliation", affiliation)
    return top_rows(parties, condition, [KEY], None, PREVIEW_ROWS)


def preview_sponsor_trials(cohort: DataFrame, sponsor: str = DEFAULT_ORGANIZATION) -> DataFrame:
    return top_rows(cohort, _eq("sponsor", sponsor), ["nct"], None, COHORT_PREVIEW_ROWS)


def preview_earliest_completed(cohort: DataFrame) -> DataFrame:
    return top_rows(cohort, _eq("status", "Completed"), ["start_year"], None, COHORT_PREVIEW_ROWS)


# -- countries and citations --------------------------------------------------

def preview_country(locations: DataFrame, country: str = "China") -> DataFrame:
    """First ten studies, by registry number, whose non-null site countries all equal ``country``.

    Minimum and maximum decide that without building the studies' country lists.
    """
    per_study = (
        locations.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.min("facility_country").alias("lo"), F.max("facility_country").alias("hi"))
    )
    only = per_study.where((F.col("lo") == F.lit(country)) & (F.col("hi") == F.lit(country)))
    return only.select(KEY, F.col("lo").alias("country")).orderBy(KEY).limit(PREVIEW_ROWS)


def preview_removed_country(removed: DataFrame, country: str = "United Kingdom") -> DataFrame:
    """First ten studies whose list of removed countries is exactly ``country``.

    A list holds the countries that a study dropped, as the registry stores it, so
    one that names further countries does not match.  The study itself may still
    be registered.
    """
    return top_rows(removed, _eq("country", country), [KEY], None, PREVIEW_ROWS)


def preview_unpublished(citations: DataFrame) -> DataFrame:
    """First ten study citations equal to the stock not-published sentence."""
    return top_rows(citations, _eq("citation", UNPUBLISHED_CITATION), [KEY], None, PREVIEW_ROWS)


def preview_by_pmid(citations: DataFrame, pmid: int = 21518985) -> DataFrame:
    """First ten results citations carrying one PubMed id."""
    return top_rows(citations, _eq("pmid", pmid), [KEY], None, PREVIEW_ROWS)


# -- listings over modeled joins ---------------------------------------------

def leading_rows(rows: DataFrame, serial: str, k: int) -> DataFrame:
    """Rows whose ``serial`` is at most the ``k``-th smallest (nulls first).

    In a listing ordered first by the driving row's serial, every driving row
    yields at least one output row, so no row with a larger serial can reach
    the first ``k``.  Keeping only these rows lets the listing join a handful
    of rows instead of joining whole tables (and, for a many-to-many listing,
    instead of emitting every pair of a study's rows).  Ties on the cut-off
    serial are all kept, so the result stays exact.
    """
    first = rows.select(serial).orderBy(F.col(serial).asc_nulls_first()).limit(k)
    cutoff = first.select(F.max(serial)).scalar()
    return rows.where(F.col(serial).isNull() | (F.col(serial) <= cutoff))


def rows_of_keys(other: DataFrame, leading: DataFrame) -> DataFrame:
    """Rows of ``other`` whose registry number occurs among ``leading`` rows.

    Rows sharing a serial are copies of one record, so the leading rows of a
    listing hold at most as many registry numbers as the listing has rows.
    That small set is computed once as a scalar subquery and filters the scan
    of ``other``, so the final join never shuffles the whole table.
    """
    keys = leading.select(F.collect_set(KEY)).scalar()
    return other.where(F.array_contains(keys, F.col(KEY)))


def _listing(joined: DataFrame, condition: Column, serial: Column, columns: Sequence[str]) -> DataFrame:
    columns = list(columns)
    ordered = joined.where(condition).orderBy(serial.asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in columns])
    return ordered.limit(LISTING_ROWS).select(*columns)


def _child_with_study(child: DataFrame, studies: DataFrame, condition: Column, child_columns: Sequence[str]) -> DataFrame:
    """Matching child rows with their study's sponsor columns."""
    matched = child.where(condition).select(KEY, F.col("serialid").alias("child_serialid"), *child_columns)
    return matched.join(studies.select(KEY, *SPONSOR_COLUMNS), KEY)


def list_experimental_arm_sponsors(studies: DataFrame, arm_groups: DataFrame) -> DataFrame:
    cols = ["arm_group_label", "arm_group_type", "description"]
    condition = _eq("arm_group_type", "Experimental")
    joined = _child_with_study(arm_groups, studies, condition, cols)
    return _listing(joined, condition, F.col("child_serialid"), [KEY, *cols, *SPONSOR_COLUMNS])


def list_drug_sponsors(studies: DataFrame, interventions: DataFrame) -> DataFrame:
    cols = ["intervention_type", "intervention_name"]
    condition = _eq("intervention_type", "Drug")
    joined = _child_with_study(interventions, studies, condition, cols)
    return _listing(joined, condition, F.col("child_serialid"), [KEY, *cols, *SPONSOR_COLUMNS])


def list_safety_sponsors(studies: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Outcomes flagged as safety issues, with their study's sponsor columns."""
    cols = ["measure", "safety_issue"]
    condition = _eq("safety_issue", True)
    joined = _child_with_study(outcomes, studies, condition, cols)
    return _listing(joined, condition, F.col("child_serialid"), [KEY, *cols, *SPONSOR_COLUMNS])


def list_drug_collaborators(interventions: DataFrame, collaborators: DataFrame) -> DataFrame:
    """Drug interventions paired with every collaborator of the same study (an
    intervention without one keeps a row of nulls), first twelve pairs.

    Only the leading interventions are paired, so a study with many
    interventions and many collaborators never has all its pairs emitted.
    """
    condition = _eq("intervention_type", "Drug")
    drugs = interventions.where(condition).select(
        KEY, F.col("serialid").alias("child_serialid"), "intervention_type", "intervention_name"
    )
    leading = leading_rows(drugs, "child_serialid", LISTING_ROWS)
    right = rows_of_keys(collaborators.select(KEY, "collaborator_agency", "collaborator_agency_class"), leading)
    joined = leading.join(right, KEY, "left")
    cols = [KEY, "intervention_type", "intervention_name", "collaborator_agency", "collaborator_agency_class"]
    return _listing(joined, condition, F.col("child_serialid"), cols)


def list_sponsor_eligibility(eligibility: DataFrame, parties: DataFrame) -> DataFrame:
    """Eligibility rules of studies next to their sponsor-type responsible party,
    first twelve by the party's serialid."""
    party_cols = ["name_title", "organization", "investigator_affiliation", "investigator_full_name"]
    condition = _eq("type", "Sponsor")
    sponsors = parties.where(condition).select(KEY, F.col("serialid").alias("party_serialid"), "type", *party_cols)
    joined = eligibility.select(KEY, *ELIGIBILITY_COLUMNS).join(sponsors, KEY)
    cols = [KEY, *ELIGIBILITY_COLUMNS, *party_cols]
    return _listing(joined, condition, F.col("party_serialid"), cols)
