"""Analytics over the registry: sites, phases, trends, cohort checks and sketches.

All of these are grouped aggregates that Spark combines map-side before the
shuffle, so a heavily populated country, phase or condition does not gather its
rows in one task.  Inputs are curated tables unless a function says staged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialspark.functions.joins import join_hot_keys
from trialspark.tables import KEY

# Relative standard deviation asked of the distinct-count sketch (HyperLogLog++).
DISTINCT_SKETCH_RSD = 0.01
# Accuracy of the quantile sketch: rank error is at most 1 / accuracy of the group.
QUANTILE_ACCURACY = 10000


def sites_by_country(locations: DataFrame) -> DataFrame:
    """Site records (distinct ``serialid``; copies count once) and distinct studies per
    staged site country, null being a country of its own."""
    return locations.groupBy("facility_country").agg(
        F.count_distinct("serialid").alias("site_records"),
        F.count_distinct(KEY).alias("studies"),
    )


def termination_rate_by_phase(studies: DataFrame) -> DataFrame:
    """Completed, terminated and withdrawn studies per phase and the terminated share
    of completed plus terminated (null when both are 0)."""
    status = F.col("overall_status")
    counted = studies.groupBy("phase").agg(
        F.count(F.lit(1)).alias("studies"),
        F.count_if(status == F.lit("Completed")).alias("completed"),
        F.count_if(status == F.lit("Terminated")).alias("terminated"),
        F.count_if(status == F.lit("Withdrawn")).alias("withdrawn"),
    )
    share = F.try_divide(
        F.col("terminated").cast("double"), (F.col("completed") + F.col("terminated")).cast("double")
    )
    return counted.withColumn("terminated_share", share)


def studies_by_start_year_and_class(studies: DataFrame) -> DataFrame:
    """Studies per start year and lead sponsor class, with the class's share of the year.

    The share divides by the year's total with a window over the small
    aggregated result, not over the studies themselves.
    """
    dated = studies.where(F.col("start_date").isNotNull())
    counted = dated.groupBy(
        F.year("start_date").alias("start_year"), F.col("lead_sponsor_agency_class")
    ).agg(F.count(F.lit(1)).alias("studies"))
    year_total = F.sum("studies").over(Window.partitionBy("start_year"))
    return counted.withColumn("class_share", (F.col("studies") / year_total).cast("double"))


def first_completed_drug_start(studies: DataFrame, interventions: DataFrame) -> DataFrame:
    """Per condition, the earliest start of a completed study whose curated
    intervention is a drug: ``(condition, first_treated)``."""
    drug_keys = interventions.where(F.col("intervention_type") == F.lit("Drug")).select(KEY)
    return (
        studies.where((F.col("overall_status") == F.lit("Completed")) & F.col("start_date").isNotNull())
        .select(KEY, "condition", "start_date")
        .join(drug_keys, KEY, "left_semi")
        .groupBy("condition")
        .agg(F.min("start_date").alias("first_treated"))
    )


def with_prior_treatment(targets: DataFrame, studies: DataFrame, interventions: DataFrame) -> DataFrame:
    """Add ``has_prior_treatment`` to ``targets`` (rows with a condition and a start date).

    True when some curated study of exactly the same condition, completed and
    with a drug as its curated intervention, started strictly earlier; null when
    the row's condition or start date is null.  The earliest such start comes
    from all ``studies`` once per condition, so each row needs one lookup by
    condition and no study is ever paired with another.
    """
    treated = first_completed_drug_start(studies, interventions)
    joined = join_hot_keys(targets, treated, "condition", "left")
    flag = (
        F.when(F.col("condition").isNull() | F.col("start_date").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.coalesce(F.col("first_treated") < F.col("start_date"), F.lit(False)))
    )
    return joined.withColumn("has_prior_treatment", flag).drop("first_treated")


def cohort_condition_prior_treatment(studies: DataFrame, interventions: DataFrame, cohort: DataFrame) -> DataFrame:
    """For each cohort trial listed in the registry: did its condition already have a
    completed drug study that started earlier?"""
    listed = studies.select(KEY, "condition", "start_date").join(cohort.select(KEY), KEY, "left_semi")
    flagged = with_prior_treatment(listed, studies, interventions)
    return flagged.select(KEY, "condition", "start_date", "has_prior_treatment")


def _prior_share(flagged: DataFrame, group: str, count_name: str) -> DataFrame:
    counted = flagged.groupBy(group).agg(
        F.count(F.lit(1)).alias(count_name),
        F.count("has_prior_treatment").alias("known"),
        F.count_if(F.col("has_prior_treatment")).alias("with_prior_treatment"),
    )
    share = F.try_divide(F.col("with_prior_treatment").cast("double"), F.col("known").cast("double"))
    return counted.withColumn("prior_treatment_share", share)


def sponsor_prior_treatment_share(studies: DataFrame, interventions: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per cohort sponsor: how many of its registry-listed trials target a condition
    that already had an earlier completed drug study.

    ``trials`` counts curated cohort rows found among curated studies, ``known``
    those with a condition and start date, ``with_prior_treatment`` those whose
    condition was already treated, and ``prior_treatment_share`` the last over
    ``known`` (null when nothing is known).
    """
    listed = studies.select(KEY, "condition", "start_date").join(cohort.select(KEY, "sponsor"), KEY)
    return _prior_share(with_prior_treatment(listed, studies, interventions), "sponsor", "trials")


def prior_treatment_by_sponsor_class(studies: DataFrame, interventions: DataFrame) -> DataFrame:
    """Per lead sponsor class: drug studies and the share whose condition already had
    an earlier completed drug study, to compare industry with other sponsors."""
    drug_keys = interventions.where(F.col("intervention_type") == F.lit("Drug")).select(KEY)
    drug_studies = studies.select(KEY, "condition", "start_date", "lead_sponsor_agency_class").join(
        drug_keys, KEY, "left_semi"
    )
    flagged = with_prior_treatment(drug_studies, studies, interventions)
    return _prior_share(flagged, "lead_sponsor_agency_class", "drug_studies")


def prior_treatment_trend(studies: DataFrame, interventions: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per start year, for large-company and other sponsors: drug studies and the
    share whose condition already had an earlier completed drug study.

    A study counts as large-company when its lead sponsor text equals a sponsor
    of the cohort.  A rising share for large companies means their new drug
    studies increasingly target conditions that already have a treatment.
    """
    drug_keys = interventions.where(F.col("intervention_type") == F.lit("Drug")).select(KEY)
    dated = studies.where(F.col("start_date").isNotNull()).select(
        KEY, "condition", "start_date", "lead_sponsor_agency"
    )
    drug_studies = dated.join(drug_keys, KEY, "left_semi")
    sponsors = cohort.select(F.col("sponsor").alias("lead_sponsor_agency")).where(F.col("lead_sponsor_agency").isNotNull()).distinct()
    marked = drug_studies.join(sponsors.withColumn("large_company", F.lit(True)), "lead_sponsor_agency", "left")
    marked = marked.withColumn("large_company", F.coalesce(F.col("large_company"), F.lit(False)))
    flagged = with_prior_treatment(marked.withColumn("start_year", F.year("start_date")), studies, interventions)
    counted = flagged.groupBy("start_year", "large_company").agg(
        F.count(F.lit(1)).alias("drug_studies"),
        F.count("has_prior_treatment").alias("known"),
        F.count_if(F.col("has_prior_treatment")).alias("with_prior_treatment"),
    )
    share = F.try_divide(F.col("with_prior_treatment").cast("double"), F.col("known").cast("double"))
    return counted.withColumn("prior_treatment_share", share)


def sponsor_condition_concentration(cohort: DataFrame) -> DataFrame:
    """Per cohort sponsor: trials, distinct conditions and the share of the most
    frequent non-null condition (0 when every condition is null)."""
    per_condition = cohort.groupBy("sponsor", "condition").agg(F.count(F.lit(1)).alias("n"))
    per_sponsor = per_condition.groupBy("sponsor").agg(
        F.sum("n").cast("bigint").alias("trials"),
        F.count("condition").alias("distinct_conditions"),
        F.max(F.when(F.col("condition").isNotNull(), F.col("n"))).alias("top_n"),
    )
    share = (F.coalesce(F.col("top_n"), F.lit(0)) / F.col("trials")).cast("double")
    return per_sponsor.select("sponsor", "trials", "distinct_conditions", share.alias("top_condition_share"))


def duration_by_phase(studies: DataFrame) -> DataFrame:
    """Mean days from start to completion per phase, over studies with both dates
    and completion on or after the start."""
    start, end = F.col("start_date"), F.col("completion_date")
    usable = studies.where(start.isNotNull() & end.isNotNull() & (end >= start))
    return usable.groupBy("phase").agg(
        F.count(F.lit(1)).alias("studies"),
        F.avg(F.datediff(end, start)).cast("double").alias("avg_duration_days"),
    )


def reconcile_cohort_status(cohort_staged: DataFrame, studies: DataFrame) -> DataFrame:
    """Distinct cohort listings whose status differs from the registry's curated status.

    Null equals null and differs from any text; a trial missing from the
    registry compares against null.
    """
    listings = cohort_staged.select(F.col("nct").alias(KEY), F.col("status").alias("cohort_status")).distinct()
    registry = studies.select(KEY, F.col("overall_status").alias("registry_status"), F.lit(True).alias("found"))
    joined = listings.join(registry, KEY, "left")
    differs = ~F.col("cohort_status").eqNullSafe(F.col("registry_status"))
    return joined.where(differs).select(
        KEY,
        "cohort_status",
        "registry_status",
        F.coalesce(F.col("found"), F.lit(False)).alias("in_registry"),
    )


def approx_distinct_facilities_by_country(locations: DataFrame, rsd: float = DISTINCT_SKETCH_RSD) -> DataFrame:
    """Estimated distinct facility names and exact row count per staged site country.

    The HyperLogLog++ sketches merge map-side, so the cost stays one pass with a
    small shuffle however many sites a country has.
    """
    return locations.groupBy("facility_country").agg(
        F.approx_count_distinct("facility_name", rsd).cast("double").alias("facilities_estimate"),
        F.count(F.lit(1)).alias("rows_exact"),
    )


def approx_enrollment_quantiles(studies: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact study count and sketched median, 90th and 99th percentile enrollment per status."""
    enrolled = studies.where(F.col("enrollment").isNotNull())
    quantiles = F.percentile_approx("enrollment", [0.5, 0.9, 0.99], accuracy)
    counted = enrolled.groupBy("overall_status").agg(
        F.count(F.lit(1)).alias("n"), quantiles.alias("q")
    )
    return counted.select(
        "overall_status",
        "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )
