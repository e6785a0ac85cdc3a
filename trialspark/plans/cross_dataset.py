"""Comparisons between the whole registry and the cohort of large-company trials.

Each result unions a registry branch with a cohort branch, labelled in a first
column ``dataset``.  Inputs are curated studies and curated cohort trials.
Every comparison groups the studies once, and both branches and their totals come
from the grouped counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark.functions.aggregates import percent_of
from trialspark.tables import KEY

# Labels of the two branches.
REGISTRY_LABEL = "clinical studies main"
COHORT_LABEL = "cohort"

# Enrollment above which a study counts as an outlier in the enrollment comparison.
ENROLLMENT_OUTLIER = 75000
# A registry status is common when it holds more than this percentage of studies.
STATUS_SHARE_THRESHOLD = 2
TOP_CONDITIONS = 10


def _figures(counted: Column, suffix: str = "") -> list[Column]:
    """Minimum, maximum, sum and number of enrollments over the rows for which ``counted`` holds."""
    enrollment = F.when(counted, F.col("enrollment"))
    parts = {"min": F.min(enrollment), "max": F.max(enrollment), "sum": F.sum(enrollment), "n": F.count(enrollment)}
    return [part.alias(name + suffix) for name, part in parts.items()]


def _merged_figures(counted: Column, suffix: str = "") -> Column:
    """The figures of all groups for which ``counted`` holds, as the result's columns."""
    lowest, highest, total, n = (F.when(counted, F.col(name + suffix)) for name in ("min", "max", "sum", "n"))
    return F.struct(
        F.min(lowest).alias("min_enrollment"),
        F.max(highest).alias("max_enrollment"),
        F.try_divide(F.sum(total).cast("double"), F.sum(n).cast("double")).alias("avg_enrollment"),
    )


def compare_enrollment(studies: DataFrame, cohort: DataFrame, outlier: int = ENROLLMENT_OUTLIER) -> DataFrame:
    """Min, max and mean enrollment of non-cohort-sponsor studies against cohort-sponsor studies.

    The registry branch drops every study whose sponsor is a cohort sponsor or
    has any study above ``outlier``, with ``NOT IN`` null semantics: a null among
    the dropped sponsors leaves no study, and a study without sponsor counts only
    if no sponsor is dropped.  The cohort branch keeps cohort-sponsor studies and
    drops only the oversized studies.  Always two rows.  Both come from one
    grouping of the studies by sponsor.
    """
    enrolled = studies.select(F.col("lead_sponsor_agency").alias("sponsor"), "enrollment", F.lit(False).alias("in_cohort"))
    listed = cohort.select("sponsor", F.lit(None).cast("bigint").alias("enrollment"), F.lit(True).alias("in_cohort"))
    sponsors = (
        enrolled.unionByName(listed)
        .groupBy("sponsor")
        .agg(
            F.bool_or("in_cohort").alias("in_cohort"),
            *_figures(F.lit(True)),
            *_figures(F.col("enrollment") <= outlier, "_usual"),
        )
        .withColumn("dropped", F.col("in_cohort") | F.coalesce(F.col("max") > outlier, F.lit(False)))
    )
    named = F.col("sponsor").isNotNull()
    both = sponsors.agg(
        F.coalesce(F.bool_or("dropped"), F.lit(False)).alias("any_dropped"),
        F.coalesce(F.bool_or(F.col("dropped") & ~named), F.lit(False)).alias("null_dropped"),
        _merged_figures(~F.col("dropped")).alias("kept"),
        _merged_figures(~F.col("dropped") & named).alias("kept_named"),
        _merged_figures(F.col("in_cohort") & named, "_usual").alias("cohort"),
    )
    registry = F.when(~F.col("any_dropped"), F.col("kept")).when(~F.col("null_dropped"), F.col("kept_named"))
    branches = F.array(
        F.struct(F.lit(REGISTRY_LABEL).alias("dataset"), registry.alias("figures")),
        F.struct(F.lit(COHORT_LABEL).alias("dataset"), F.col("cohort").alias("figures")),
    )
    return both.select(F.inline(branches)).select("dataset", "figures.*")


def _compared_shares(counts: DataFrame, kept: DataFrame, value: str, null_in: str) -> DataFrame:
    """A registry and a cohort row per ``value`` in ``kept``, each with its share of its branch.

    ``counts`` and ``kept`` hold a ``registry`` and a ``cohort`` count per value.  A
    branch has no row for a value that it never holds, and only branch
    ``null_in`` has one for null.  The totals add up the same grouped counts, so
    Spark computes the grouping once.
    """
    totals = _totals(counts)
    branches = F.array(
        *[
            F.struct(
                F.lit(label).alias("dataset"),
                F.col(value).alias(value),
                F.col(branch).alias("count"),
                percent_of(branch, totals[branch]).alias("percent"),
            )
            for label, branch in ((REGISTRY_LABEL, "registry"), (COHORT_LABEL, "cohort"))
        ]
    )
    counted = (F.col("count") > 0) & (F.col(value).isNotNull() | (F.col("dataset") == null_in))
    return kept.select(F.inline(branches)).where(counted)


def _totals(counts: DataFrame) -> Column:
    return counts.select(F.struct(F.sum("registry").alias("registry"), F.sum("cohort").alias("cohort"))).scalar()


def compare_status_share(
    studies: DataFrame, cohort: DataFrame, threshold_percent: int = STATUS_SHARE_THRESHOLD
) -> DataFrame:
    """Share of each common status in the registry and among cohort-joined studies.

    A registry status is kept when its share is strictly above the threshold
    (compared exactly in integers).  The cohort branch counts the registry
    status of studies joined to the cohort, limited to the kept statuses, as a
    share of all joined studies.
    """
    listed = cohort.select(KEY, F.lit(True).alias("listed"))
    counts = (
        studies.select(KEY, "overall_status")
        .join(listed, KEY, "left")
        .groupBy("overall_status")
        .agg(F.count("*").alias("registry"), F.count("listed").alias("cohort"))
    )
    kept = counts.where(F.col("registry") * 100 > _totals(counts)["registry"] * threshold_percent)
    return _compared_shares(counts, kept, "overall_status", null_in=REGISTRY_LABEL)


def compare_top_conditions(studies: DataFrame, cohort: DataFrame, k: int = TOP_CONDITIONS) -> DataFrame:
    """How often the cohort's ``k`` commonest conditions occur in the cohort and the registry.

    Ties go to the smaller condition, null first.  A null condition can take a
    slot but never matches a study.
    """
    counts = (
        studies.select("condition", F.lit(1).alias("registry"), F.lit(0).alias("cohort"))
        .unionByName(cohort.select("condition", F.lit(0).alias("registry"), F.lit(1).alias("cohort")))
        .groupBy("condition")
        .agg(F.sum("registry").alias("registry"), F.sum("cohort").alias("cohort"))
    )
    top = counts.where(F.col("cohort") > 0).orderBy(F.desc("cohort"), F.col("condition").asc_nulls_first()).limit(k)
    return _compared_shares(counts, top, "condition", null_in=COHORT_LABEL)
