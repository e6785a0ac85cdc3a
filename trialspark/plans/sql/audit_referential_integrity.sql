-- Staged child rows and rows whose registry number has no staged study.
WITH study_keys AS (SELECT DISTINCT nct_number FROM clinical_studies_main WHERE nct_number IS NOT NULL)
SELECT 'arm_groups' AS table_name, count(*) AS child_rows,
       count(*) FILTER (WHERE nct_number IS NULL OR nct_number NOT IN (SELECT nct_number FROM study_keys)) AS orphan_rows
FROM arm_groups
UNION ALL
SELECT 'clinical_results' AS table_name, count(*) AS child_rows,
       count(*) FILTER (WHERE nct_number IS NULL OR nct_number NOT IN (SELECT nct_number FROM study_keys)) AS orphan_rows
FROM clinical_results
UNION ALL
SELECT 'collaborators' AS table_name, count(*) AS child_rows,
       count(*) FILTER (WHERE nct_number IS NULL OR nct_number NOT IN (SELECT nct_number FROM study_keys)) AS orphan_rows
FROM collaborators
UNION ALL
SELECT 'contacts' AS table_name, count(*) AS child_rows,
       count(*) FILTER (WHERE nct_number IS NULL OR nct_number NOT IN (SELECT nct_number FROM study_keys)) AS orphan_rows
FROM contacts
UNION ALL
SELECT 'interventions' AS table_name, count(*) AS child_rows,
       count(*) FILTER (WHERE nct_number IS NULL OR nct_number NOT IN (SELECT nct_number FROM study_keys)) AS orphan_rows
FROM interventions
UNION ALL
SELECT 'locations' AS table_name, count(*) AS child_rows,
       count(*) FILTER (WHERE nct_number IS NULL OR nct_number NOT IN (SELECT nct_number FROM study_keys)) AS orphan_rows
FROM locations
UNION ALL
SELECT 'primary_outcomes' AS table_name, count(*) AS child_rows,
       count(*) FILTER (WHERE nct_number IS NULL OR nct_number NOT IN (SELECT nct_number FROM study_keys)) AS orphan_rows
FROM primary_outcomes
UNION ALL
SELECT 'secondary_outcomes' AS table_name, count(*) AS child_rows,
       count(*) FILTER (WHERE nct_number IS NULL OR nct_number NOT IN (SELECT nct_number FROM study_keys)) AS orphan_rows
FROM secondary_outcomes
UNION ALL
SELECT 'other_outcomes' AS table_name, count(*) AS child_rows,
       count(*) FILTER (WHERE nct_number IS NULL OR nct_number NOT IN (SELECT nct_number FROM study_keys)) AS orphan_rows
FROM other_outcomes
UNION ALL
SELECT 'responsible_parties' AS table_name, count(*) AS child_rows,
       count(*) FILTER (WHERE nct_number IS NULL OR nct_number NOT IN (SELECT nct_number FROM study_keys)) AS orphan_rows
FROM responsible_parties
UNION ALL
SELECT 'cohort_trials' AS table_name, count(*) AS child_rows,
       count(*) FILTER (WHERE nct IS NULL OR nct NOT IN (SELECT nct_number FROM study_keys)) AS orphan_rows
FROM cohort_trials
