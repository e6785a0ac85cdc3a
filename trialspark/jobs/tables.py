"""Jobs that write modeled and curated tables into the catalog.

Each job reads the folder's staged extract, builds its table and writes it with
the declared schema, replacing the table's old rows; curation jobs also dump the
records before and after deduplication as JSON lines.  The result returned is
the table as read back from the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialspark.jobs.common import modeled
from trialspark.operators.curation import curate_by_natural_key, curate_table
from trialspark.sources.catalog import Warehouse
from trialspark.tables import KEY, modeled_schema


def write_modeled(spark: SparkSession, folder: str, name: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build modeled table ``name`` from the folder's staging and replace it in the catalog."""
    warehouse = warehouse or Warehouse(spark)
    return warehouse.replace(modeled(spark, folder, name), "modeled", name, schema=modeled_schema(name))


def write_curated(
    spark: SparkSession,
    folder: str,
    name: str,
    warehouse: Warehouse | None = None,
    dump: bool = True,
) -> DataFrame:
    """Curate table ``name`` (one row per registry number) and replace it in the catalog."""
    warehouse = warehouse or Warehouse(spark)
    source = modeled(spark, folder, name)
    if dump:
        warehouse.dump_records(source, "curated", name, "before")
    result = warehouse.replace(curate_table(source, name), "curated", name, schema=modeled_schema(name), bucket_by=KEY)
    if dump:
        warehouse.dump_records(result, "curated", name, "after")
    return result


def model_clinical_studies_main(spark: SparkSession, folder: str) -> DataFrame:
    """Modeled studies: every staged row, study columns typed (four dates cast), official's name renamed."""
    return write_modeled(spark, folder, "clinical_studies_main")


def model_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Modeled eligibility: the seven eligibility columns of every staged study row, split into their own table."""
    return write_modeled(spark, folder, "eligibility")


def model_arm_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Modeled arm groups: every staged row with the modeled columns in order."""
    return write_modeled(spark, folder, "arm_groups")


def model_clinical_results(spark: SparkSession, folder: str) -> DataFrame:
    """Modeled results: every staged row with the modeled columns in order."""
    return write_modeled(spark, folder, "clinical_results")


def model_collaborators(spark: SparkSession, folder: str) -> DataFrame:
    """Modeled collaborators: every staged row with the modeled columns in order."""
    return write_modeled(spark, folder, "collaborators")


def model_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Modeled contacts: every staged row; names beyond the last name and degrees dropped."""
    return write_modeled(spark, folder, "contacts")


def model_contact_full(spark: SparkSession, folder: str) -> DataFrame:
    """Fuller modeled contacts: every staged row including first and middle names and degrees."""
    return write_modeled(spark, folder, "contact_full")


def model_interventions(spark: SparkSession, folder: str) -> DataFrame:
    """Modeled interventions: every staged row with the modeled columns in order."""
    return write_modeled(spark, folder, "interventions")


def model_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Modeled sites: every staged row with the modeled columns in order."""
    return write_modeled(spark, folder, "locations")


def model_responsible_parties(spark: SparkSession, folder: str) -> DataFrame:
    """Modeled responsible parties: every staged row with the modeled columns in order."""
    return write_modeled(spark, folder, "responsible_parties")


def model_primary_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Modeled primary outcomes: every staged row with the modeled columns in order."""
    return write_modeled(spark, folder, "primary_outcomes")


def model_secondary_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Modeled secondary outcomes: every staged row with the modeled columns in order."""
    return write_modeled(spark, folder, "secondary_outcomes")


def model_other_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Modeled other outcomes: every staged row, outcome_description renamed to description."""
    return write_modeled(spark, folder, "other_outcomes")


def model_cohort_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Modeled cohort trials: the registry number renamed, summary, enrollment and status dropped."""
    return write_modeled(spark, folder, "cohort_trials")


def curate_clinical_studies_main(spark: SparkSession, folder: str) -> DataFrame:
    """Curated studies: one whole row per registry number, lowest serialid first; dumps before and after."""
    return write_curated(spark, folder, "clinical_studies_main")


def curate_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Curated eligibility: one row per registry number, first in order of all columns; dumps before and after."""
    return write_curated(spark, folder, "eligibility")


def curate_arm_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Curated arm groups: one whole row per registry number, lowest serialid first; dumps before and after."""
    return write_curated(spark, folder, "arm_groups")


def curate_clinical_results(spark: SparkSession, folder: str) -> DataFrame:
    """Curated results: one whole row per registry number, lowest serialid first; dumps before and after."""
    return write_curated(spark, folder, "clinical_results")


def curate_collaborators(spark: SparkSession, folder: str) -> DataFrame:
    """Curated collaborators: one whole row per registry number, lowest serialid first; dumps before and after."""
    return write_curated(spark, folder, "collaborators")


def curate_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Curated contacts: one whole row per registry number, lowest serialid first; dumps before and after."""
    return write_curated(spark, folder, "contacts")


def curate_interventions(spark: SparkSession, folder: str) -> DataFrame:
    """Curated interventions: one whole row per registry number, lowest serialid first; dumps before and after."""
    return write_curated(spark, folder, "interventions")


def curate_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Curated sites: one whole row per registry number (distinct sites collapse); dumps before and after."""
    return write_curated(spark, folder, "locations")


def curate_responsible_parties(spark: SparkSession, folder: str) -> DataFrame:
    """Curated responsible parties: one whole row per registry number; dumps before and after."""
    return write_curated(spark, folder, "responsible_parties")


def curate_primary_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Curated primary outcomes: one whole row per registry number; dumps before and after."""
    return write_curated(spark, folder, "primary_outcomes")


def curate_secondary_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Curated secondary outcomes (read from the secondary table): one row per registry number."""
    return write_curated(spark, folder, "secondary_outcomes")


def curate_other_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Curated other outcomes: one whole row per registry number; dumps before and after."""
    return write_curated(spark, folder, "other_outcomes")


def curate_cohort_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Curated cohort trials: one row per registry number, first in order of all columns; dumps before and after."""
    return write_curated(spark, folder, "cohort_trials")


def curate_locations_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate sites on their natural key so distinct sites of one study survive."""
    warehouse = Warehouse(spark)
    sites = curate_by_natural_key(modeled(spark, folder, "locations"), "locations")
    return warehouse.replace(sites, "curated", "locations_by_site", schema=modeled_schema("locations"))


def dedupe_sample(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """Trial run of site curation: take the first ``n`` modeled sites (by registry
    number, then all columns) and curate only those, into a separate table."""
    from trialspark.operators.dedupe import dedupe_sample as sample_then_dedupe
    from trialspark.tables import MODELED

    spec = MODELED["locations"]
    sample = sample_then_dedupe(modeled(spark, folder, "locations"), n, order_by=spec.survivor_order())
    return Warehouse(spark, layers={"curated": "curated_samples"}).replace(
        sample, "curated", "locations", schema=modeled_schema("locations")
    )
