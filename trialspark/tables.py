"""Declared schemas and table specs for the three layers.

Staging keeps the extracts as given.  The modeled layer selects and types the
columns each table keeps (one modeled row per staged row).  The curated layer
keeps one whole row per registry number.  A single spec per modeled table
replaces one hand-written job per table: it names the staged source, the output
columns with their source expressions, the natural key used by duplicate audits
and site-level deduplication, and the order that picks a curated survivor.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

KEY = "nct_number"

# Registry number column of each staged table (the cohort extract calls it `nct`).
STAGED_KEY = {"cohort_trials": "nct"}

# Staged column types, exactly as the extracts deliver them.
STAGED_DDL = {
    "clinical_studies_main": (
        "nct_number string, rank bigint, org_study_id string, secondary_id string, "
        "official_title string, brief_summary string, overall_status string, "
        "enrollment bigint, enrollment_type string, start_date string, "
        "completion_date string, eligibility_study_pop string, "
        "eligibility_sampling_method string, eligibility_criteria string, "
        "eligibility_gender string, eligibility_minimum_age string, "
        "eligibility_maximum_age string, eligibility_healthy_volunteers string, "
        "condition string, number_of_arms bigint, number_of_groups bigint, "
        "phase string, study_type string, study_design string, "
        "first_received_date string, verification_date string, "
        "lead_sponsor_agency string, lead_sponsor_agency_class string, "
        "overall_official_last_name string, overall_official_affiliation string, "
        "serialid bigint, source_serialid bigint"
    ),
    "arm_groups": (
        "nct_number string, arm_group_label string, arm_group_type string, "
        "description string, serialid bigint, source_serialid bigint"
    ),
    "clinical_results": (
        "nct_number string, type string, title string, description string, "
        "time_frame string, safety_issue boolean, posting_date string, "
        "results_population string, serialid bigint, source_serialid bigint"
    ),
    "collaborators": (
        "nct_number string, collaborator_agency string, "
        "collaborator_agency_class string, serialid bigint, source_serialid bigint"
    ),
    "contacts": (
        "nct_number string, first_name string, middle_name string, last_name string, "
        "degrees string, phone string, phone_ext string, email string, "
        "serialid bigint, source_serialid bigint"
    ),
    "interventions": (
        "nct_number string, intervention_type string, intervention_name string, "
        "description string, arm_group_label string, other_name string, "
        "serialid bigint, source_serialid bigint"
    ),
    "locations": (
        "nct_number string, facility_name string, facility_city string, "
        "facility_state string, facility_zip string, facility_country string, "
        "serialid bigint, source_serialid bigint"
    ),
    "primary_outcomes": (
        "nct_number string, measure string, time_frame string, safety_issue boolean, "
        "description string, serialid bigint, source_serialid bigint"
    ),
    "secondary_outcomes": (
        "nct_number string, measure string, time_frame string, safety_issue boolean, "
        "description string, serialid bigint, source_serialid bigint"
    ),
    "other_outcomes": (
        "nct_number string, measure string, time_frame string, safety_issue boolean, "
        "outcome_description string, serialid bigint, source_serialid bigint"
    ),
    "responsible_parties": (
        "nct_number string, name_title string, organization string, type string, "
        "investigator_affiliation string, investigator_full_name string, "
        "investigator_title string, serialid bigint, source_serialid bigint"
    ),
    "cohort_trials": (
        "nct string, sponsor string, title string, summary string, start_year bigint, "
        "start_month bigint, phase string, enrollment bigint, status string, "
        "condition string"
    ),
    "study_references": "nct_number string, citation string, pmid bigint, serialid bigint, source_serialid bigint",
    "results_reference": "nct_number string, citation string, pmid bigint, serialid bigint, source_serialid bigint",
    "removed_trial_location_countries": "nct_number string, country string, serialid bigint, source_serialid bigint",
}

# Extracts that are staged and queried as they are, without a modeled or curated table.
SUPPLEMENTS = ("study_references", "results_reference", "removed_trial_location_countries")
STAGED_TABLES = tuple(t for t in STAGED_DDL if t not in SUPPLEMENTS)

# The ten registry child tables (everything keyed by a study except the cohort).
CHILD_TABLES = (
    "arm_groups",
    "clinical_results",
    "collaborators",
    "contacts",
    "interventions",
    "locations",
    "primary_outcomes",
    "secondary_outcomes",
    "other_outcomes",
    "responsible_parties",
)

DATE_COLUMNS = ("start_date", "completion_date", "first_received_date", "verification_date")

ELIGIBILITY_COLUMNS = (
    "eligibility_study_pop",
    "eligibility_sampling_method",
    "eligibility_criteria",
    "eligibility_gender",
    "eligibility_minimum_age",
    "eligibility_maximum_age",
    "eligibility_healthy_volunteers",
)


def staged_schema(table: str) -> StructType:
    """Declared schema of a staged table."""
    return StructType.fromDDL(STAGED_DDL[table])


@dataclass(frozen=True)
class ModeledSpec:
    """How one modeled table is built from staging and curated afterwards.

    ``columns`` lists ``(output_name, staged_source)`` in output order; a date
    output is cast from ISO text.  ``natural_key`` holds the columns besides
    ``nct_number`` that identify a distinct child record.  ``curated`` says
    whether the table has a curated counterpart.
    """

    name: str
    source: str
    columns: tuple[tuple[str, str], ...]
    natural_key: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    curated: bool = True
    types: dict[str, str] = field(default_factory=dict)

    @property
    def output_columns(self) -> tuple[str, ...]:
        return tuple(out for out, _ in self.columns)

    @property
    def has_serialid(self) -> bool:
        return "serialid" in self.output_columns

    def survivor_order(self) -> tuple[str, ...]:
        """Columns ordering the curated survivor: lowest serialid first, then
        every other column in listed order (ascending, nulls last)."""
        rest = [c for c in self.output_columns if c not in (KEY, "serialid")]
        head = ["serialid"] if self.has_serialid else []
        return tuple(head + rest)


def _same(*names: str) -> tuple[tuple[str, str], ...]:
    return tuple((n, n) for n in names)


_OUTCOME = ("measure", "time_frame", "safety_issue", "description", "serialid")

MODELED: dict[str, ModeledSpec] = {
    spec.name: spec
    for spec in (
        ModeledSpec(
            "clinical_studies_main",
            "clinical_studies_main",
            _same(
                KEY, "org_study_id", "secondary_id", "official_title", "brief_summary",
                "overall_status", "enrollment", "enrollment_type", "start_date",
                "completion_date", "condition", "number_of_arms", "number_of_groups",
                "phase", "study_type", "study_design", "first_received_date",
                "verification_date", "lead_sponsor_agency", "lead_sponsor_agency_class",
            )
            + (("official_full_name", "overall_official_last_name"),)
            + _same("overall_official_affiliation", "serialid"),
            natural_key=(
                "org_study_id", "secondary_id", "official_title", "overall_status",
                "enrollment", "enrollment_type",
            ),
            dates=DATE_COLUMNS,
        ),
        ModeledSpec(
            "eligibility",
            "clinical_studies_main",
            _same(KEY, *ELIGIBILITY_COLUMNS),
            natural_key=(
                "eligibility_study_pop", "eligibility_sampling_method",
                "eligibility_criteria", "eligibility_gender",
            ),
        ),
        ModeledSpec(
            "arm_groups",
            "arm_groups",
            _same(KEY, "arm_group_label", "arm_group_type", "description", "serialid"),
            natural_key=("arm_group_label", "arm_group_type"),
        ),
        ModeledSpec(
            "clinical_results",
            "clinical_results",
            _same(
                KEY, "type", "title", "time_frame", "safety_issue",
                "results_population", "serialid",
            ),
            natural_key=("type", "title", "time_frame"),
        ),
        ModeledSpec(
            "collaborators",
            "collaborators",
            _same(KEY, "collaborator_agency", "collaborator_agency_class", "serialid"),
            natural_key=("collaborator_agency", "collaborator_agency_class"),
        ),
        ModeledSpec(
            "contacts",
            "contacts",
            _same(KEY, "last_name", "phone", "phone_ext", "email", "serialid"),
            natural_key=("last_name", "phone", "phone_ext", "email"),
        ),
        ModeledSpec(
            "contact_full",
            "contacts",
            _same(
                KEY, "first_name", "middle_name", "last_name", "degrees", "phone",
                "phone_ext", "email", "serialid",
            ),
            natural_key=("last_name", "phone", "phone_ext", "email"),
            curated=False,
        ),
        ModeledSpec(
            "interventions",
            "interventions",
            _same(
                KEY, "intervention_type", "intervention_name", "arm_group_label",
                "serialid",
            ),
            natural_key=("intervention_type", "intervention_name", "arm_group_label"),
        ),
        ModeledSpec(
            "locations",
            "locations",
            _same(
                KEY, "facility_name", "facility_city", "facility_state", "facility_zip",
                "facility_country", "serialid",
            ),
            natural_key=(
                "facility_name", "facility_city", "facility_state", "facility_zip",
                "facility_country",
            ),
        ),
        ModeledSpec(
            "responsible_parties",
            "responsible_parties",
            _same(
                KEY, "name_title", "organization", "type", "investigator_affiliation",
                "investigator_full_name", "investigator_title", "serialid",
            ),
            natural_key=(
                "name_title", "organization", "type", "investigator_affiliation",
                "investigator_full_name", "investigator_title",
            ),
        ),
        ModeledSpec(
            "primary_outcomes",
            "primary_outcomes",
            _same(KEY, *_OUTCOME),
            natural_key=("measure", "time_frame", "safety_issue", "description"),
        ),
        ModeledSpec(
            "secondary_outcomes",
            "secondary_outcomes",
            _same(KEY, *_OUTCOME),
            natural_key=("measure", "time_frame", "safety_issue", "description"),
        ),
        ModeledSpec(
            "other_outcomes",
            "other_outcomes",
            _same(KEY, "measure", "time_frame", "safety_issue")
            + (("description", "outcome_description"),)
            + _same("serialid"),
            natural_key=("measure", "time_frame", "safety_issue", "description"),
        ),
        ModeledSpec(
            "cohort_trials",
            "cohort_trials",
            ((KEY, "nct"),)
            + _same("sponsor", "title", "start_year", "start_month", "phase", "condition"),
        ),
    )
}

MODELED_TABLES = tuple(MODELED)
CURATED_TABLES = tuple(name for name, spec in MODELED.items() if spec.curated)


def modeled_schema(name: str) -> StructType:
    """Declared schema of a modeled (and curated) table."""
    spec = MODELED[name]
    staged = staged_schema(spec.source)
    fields = []
    for out, source in spec.columns:
        type_name = "date" if out in spec.dates else staged[source].dataType.simpleString()
        fields.append(f"{out} {type_name}")
    return StructType.fromDDL(", ".join(fields))


def staged_key(table: str) -> str:
    """Registry number column of a staged table."""
    return STAGED_KEY.get(table, KEY)
