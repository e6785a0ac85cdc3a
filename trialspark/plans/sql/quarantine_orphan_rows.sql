-- Staged child rows without a registered study, one row per record.
WITH children AS (
    SELECT 'arm_groups' AS table_name, serialid, nct_number FROM arm_groups
    UNION ALL SELECT 'clinical_results' AS table_name, serialid, nct_number FROM clinical_results
    UNION ALL SELECT 'collaborators' AS table_name, serialid, nct_number FROM collaborators
    UNION ALL SELECT 'contacts' AS table_name, serialid, nct_number FROM contacts
    UNION ALL SELECT 'interventions' AS table_name, serialid, nct_number FROM interventions
    UNION ALL SELECT 'locations' AS table_name, serialid, nct_number FROM locations
    UNION ALL SELECT 'primary_outcomes' AS table_name, serialid, nct_number FROM primary_outcomes
    UNION ALL SELECT 'secondary_outcomes' AS table_name, serialid, nct_number FROM secondary_outcomes
    UNION ALL SELECT 'other_outcomes' AS table_name, serialid, nct_number FROM other_outcomes
    UNION ALL SELECT 'responsible_parties' AS table_name, serialid, nct_number FROM responsible_parties
    UNION ALL SELECT 'study_references' AS table_name, serialid, nct_number FROM study_references
    UNION ALL SELECT 'results_reference' AS table_name, serialid, nct_number FROM results_reference
    UNION ALL SELECT 'removed_trial_location_countries' AS table_name, serialid, nct_number FROM removed_trial_location_countries
)
SELECT table_name, serialid, nct_number, CASE WHEN nct_number IS NULL THEN 'no number' ELSE 'unknown study' END AS reason,
       count(*) AS copies
FROM children
WHERE nct_number IS NULL OR nct_number NOT IN (SELECT nct_number FROM clinical_studies_main)
GROUP BY ALL
