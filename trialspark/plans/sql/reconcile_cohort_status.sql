-- Distinct cohort listings whose status differs from the curated registry status.
WITH studies AS (
    SELECT nct_number, overall_status, enrollment, CAST(start_date AS DATE) AS start_date,
           CAST(completion_date AS DATE) AS completion_date, condition, phase,
           lead_sponsor_agency, lead_sponsor_agency_class, serialid
    FROM clinical_studies_main
    QUALIFY row_number() OVER (PARTITION BY nct_number ORDER BY serialid) = 1
),
listings AS (SELECT DISTINCT nct AS nct_number, status AS cohort_status FROM cohort_trials)
SELECT l.nct_number, l.cohort_status, s.overall_status AS registry_status, s.nct_number IS NOT NULL AS in_registry
FROM listings l LEFT JOIN studies s ON l.nct_number = s.nct_number
WHERE l.cohort_status IS DISTINCT FROM s.overall_status
