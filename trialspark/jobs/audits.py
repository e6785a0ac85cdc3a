"""Audit jobs over the staged, modeled and curated layers of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialspark.jobs.common import curated, modeled, staged
from trialspark.operators import audits
from trialspark.plans.refresh import write_curated
from trialspark.sources.catalog import Warehouse
from trialspark.tables import (
    CHILD_TABLES,
    CURATED_TABLES,
    KEY,
    MODELED,
    MODELED_TABLES,
    STAGED_TABLES,
    staged_key,
)

STUDIES = "clinical_studies_main"


def audit_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Row and key counts of the 12 staged and 14 modeled tables."""
    entries = [("staging", t, staged(spark, folder, t), staged_key(t)) for t in STAGED_TABLES]
    entries += [("modeled", t, modeled(spark, folder, t), KEY) for t in MODELED_TABLES]
    return audits.audit_key_cardinality(entries)


def audit_candidate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Could ``nct_number`` or ``rank`` key the staged study table?"""
    return audits.audit_candidate_keys(staged(spark, folder, STUDIES), (KEY, "rank"))


def audit_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Registry numbers held by several rows of each staged table, and repeated study ranks."""
    entries = [(t, KEY, staged(spark, folder, t), staged_key(t)) for t in STAGED_TABLES]
    entries.append((STUDIES, "rank", staged(spark, folder, STUDIES), "rank"))
    return audits.audit_duplicate_keys(entries)


def audit_singleton_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Registry numbers held by exactly one row of each staged table."""
    entries = [(t, staged(spark, folder, t), staged_key(t)) for t in STAGED_TABLES]
    return audits.audit_singleton_keys(entries)


def audit_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most repeated site records of modeled locations."""
    spec = MODELED["locations"]
    return audits.audit_duplicate_records(modeled(spark, folder, "locations"), (KEY,) + spec.natural_key)


def audit_duplicate_records_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most repeated natural keys of every modeled table, in one labelled result."""
    tables = {t: (modeled(spark, folder, t), (KEY,) + MODELED[t].natural_key) for t in MODELED_TABLES}
    return audits.audit_duplicate_records_by_table({t: v for t, v in tables.items() if len(v[1]) > 1})


def audit_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Curated child rows without a curated study, per child (eligibility included)."""
    children = {t: curated(spark, folder, t) for t in CHILD_TABLES + ("eligibility",)}
    return audits.audit_orphans(curated(spark, folder, STUDIES), children)


def audit_referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Staged child rows and orphans per child table, cohort included."""
    children = {t: (staged(spark, folder, t), staged_key(t)) for t in CHILD_TABLES + ("cohort_trials",)}
    return audits.audit_referential_integrity(spark, staged(spark, folder, STUDIES), children)


def audit_curated_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 13 curated tables, then check that each has one row per registry number."""
    tables = {t: modeled(spark, folder, t) for t in CURATED_TABLES}
    return audits.audit_curated_unique(write_curated(Warehouse(spark), tables))
