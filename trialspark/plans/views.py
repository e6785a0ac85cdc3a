"""Persistent reporting views over the curated catalog tables.

A stored view is SQL text, so each view restates its report in Spark SQL over
the curated database.  Reading a view always evaluates it against the curated
tables as they are at read time: after a refresh, or a batch of studies merged
since, it shows the new figures without being recreated.  ``NOT IN`` is written as an anti join guarded by
scalar subqueries, the same null semantics the DataFrame report uses, so the
view never falls back to a nested-loop join on large inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialspark.operators.merge import MergedTable
from trialspark.sources.catalog import Warehouse

COMPLETED_CASES = """
SELECT c.collaborator_agency_class, count(*) AS completed
FROM {studies} s
JOIN {curated}.collaborators c ON s.nct_number = c.nct_number
WHERE s.overall_status = 'Completed'
GROUP BY c.collaborator_agency_class
"""

TERMINATED_CASES = """
SELECT c.collaborator_agency_class, count(*) AS terminated
FROM {studies} s
JOIN {curated}.collaborators c ON s.nct_number = c.nct_number
WHERE s.overall_status = 'Terminated'
GROUP BY c.collaborator_agency_class
"""

ELIGIBILITY_GENDER_COUNT = """
SELECT s.lead_sponsor_agency_class,
       count_if(e.eligibility_gender = 'Male') AS males_count,
       count_if(e.eligibility_gender = 'Female') AS females_count,
       count_if(e.eligibility_gender = 'All') AS all_count
FROM {studies} s
JOIN {curated}.eligibility e ON s.nct_number = e.nct_number
WHERE s.lead_sponsor_agency_class IN ('Industry', 'NIH', 'U.S. Fed', 'Other')
GROUP BY s.lead_sponsor_agency_class
"""

AVG_ENROLLMENT = """
WITH excluded AS (
    SELECT sponsor AS value FROM {curated}.cohort_trials
    UNION
    SELECT lead_sponsor_agency FROM {studies} WHERE enrollment > 75000
),
registry AS (
    SELECT s.enrollment
    FROM {studies} s
    LEFT ANTI JOIN (SELECT value FROM excluded WHERE value IS NOT NULL) x
        ON s.lead_sponsor_agency = x.value
    WHERE (SELECT count_if(value IS NULL) FROM excluded) = 0
      AND (s.lead_sponsor_agency IS NOT NULL OR (SELECT count(*) FROM excluded) = 0)
),
cohort_branch AS (
    SELECT s.enrollment
    FROM {studies} s
    LEFT SEMI JOIN (SELECT DISTINCT sponsor FROM {curated}.cohort_trials WHERE sponsor IS NOT NULL) k
        ON s.lead_sponsor_agency = k.sponsor
    WHERE s.enrollment <= 75000
)
SELECT 'clinical studies main' AS dataset, min(enrollment) AS min_enrollment,
       max(enrollment) AS max_enrollment, CAST(avg(enrollment) AS DOUBLE) AS avg_enrollment
FROM registry
UNION ALL
SELECT 'cohort', min(enrollment), max(enrollment), CAST(avg(enrollment) AS DOUBLE)
FROM cohort_branch
"""

STATUS = """
WITH counts AS (
    SELECT s.overall_status, count(*) AS registry, count(k.nct_number) AS cohort
    FROM {studies} s
    LEFT JOIN {curated}.cohort_trials k ON s.nct_number = k.nct_number
    GROUP BY s.overall_status
),
shared AS (
    SELECT *, (SELECT struct(sum(registry) AS registry, sum(cohort) AS cohort) FROM counts) AS total
    FROM counts
)
SELECT b.dataset, overall_status, b.count, CAST(b.count AS DOUBLE) / b.total * 100 AS percent
FROM shared
LATERAL VIEW inline(array(
    struct('clinical studies main' AS dataset, registry AS count, total.registry AS total),
    struct('cohort' AS dataset, cohort AS count, total.cohort AS total)
)) b AS dataset, count, total
WHERE registry * 100 > shared.total.registry * 2
  AND b.count > 0
  AND (overall_status IS NOT NULL OR b.dataset = 'clinical studies main')
"""

CONDITIONS = """
WITH counts AS (
    SELECT condition, sum(registry) AS registry, sum(cohort) AS cohort
    FROM (
        SELECT condition, 1 AS registry, 0 AS cohort FROM {studies}
        UNION ALL
        SELECT condition, 0, 1 FROM {curated}.cohort_trials
    )
    GROUP BY condition
),
top AS (
    SELECT *, (SELECT struct(sum(registry) AS registry, sum(cohort) AS cohort) FROM counts) AS total
    FROM counts
    WHERE cohort > 0
    ORDER BY cohort DESC, condition ASC NULLS FIRST
    LIMIT 10
)
SELECT b.dataset, condition, b.count, CAST(b.count AS DOUBLE) / b.total * 100 AS percent
FROM top
LATERAL VIEW inline(array(
    struct('clinical studies main' AS dataset, registry AS count, total.registry AS total),
    struct('cohort' AS dataset, cohort AS count, total.cohort AS total)
)) b AS dataset, count, total
WHERE b.count > 0
  AND (condition IS NOT NULL OR b.dataset = 'cohort')
"""

# View name -> (SQL template, curated tables it reads).
VIEWS = {
    "v_completed_cases": (COMPLETED_CASES, ("clinical_studies_main", "collaborators")),
    "v_terminated_cases": (TERMINATED_CASES, ("clinical_studies_main", "collaborators")),
    "v_eligibility_gender_count": (ELIGIBILITY_GENDER_COUNT, ("clinical_studies_main", "eligibility")),
    "v_avg_enrollment": (AVG_ENROLLMENT, ("clinical_studies_main", "cohort_trials")),
    "v_status": (STATUS, ("clinical_studies_main", "cohort_trials")),
    "v_conditions": (CONDITIONS, ("clinical_studies_main", "cohort_trials")),
}


def view_sql(name: str, warehouse: Warehouse) -> str:
    """The view's query; studies come from their merged table, which includes batches merged since it was written."""
    template, _ = VIEWS[name]
    studies = MergedTable(warehouse, "clinical_studies_main").current
    return template.format(curated=f"`{warehouse.database('curated')}`", studies=studies)


def publish_view(warehouse: Warehouse, name: str) -> DataFrame:
    """Create or replace view ``name`` in the reporting database; returns its rows."""
    return warehouse.create_view("reporting", name, view_sql(name, warehouse))
