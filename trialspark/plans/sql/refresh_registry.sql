-- Row and key counts of every table the full refresh writes: staging as given,
-- modeled with every staged row, curated with one row per registry number.
SELECT 'staging' AS layer, 'clinical_studies_main' AS table_name, count(*) AS row_count,
       count(DISTINCT nct_number) AS distinct_keys, count(*) FILTER (WHERE nct_number IS NULL) AS null_keys
FROM clinical_studies_main
UNION ALL
SELECT 'staging' AS layer, 'arm_groups' AS table_name, count(*) AS row_count,
       count(DISTINCT nct_number) AS distinct_keys, count(*) FILTER (WHERE nct_number IS NULL) AS null_keys
FROM arm_groups
UNION ALL
SELECT 'staging' AS layer, 'clinical_results' AS table_name, count(*) AS row_count,
       count(DISTINCT nct_number) AS distinct_keys, count(*) FILTER (WHERE nct_number IS NULL) AS null_keys
FROM clinical_results
UNION ALL
SELECT 'staging' AS layer, 'collaborators' AS table_name, count(*) AS row_count,
       count(DISTINCT nct_number) AS distinct_keys, count(*) FILTER (WHERE nct_number IS NULL) AS null_keys
FROM collaborators
UNION ALL
SELECT 'staging' AS layer, 'contacts' AS table_name, count(*) AS row_count,
       count(DISTINCT nct_number) AS distinct_keys, count(*) FILTER (WHERE nct_number IS NULL) AS null_keys
FROM contacts
UNION ALL
SELECT 'staging' AS layer, 'interventions' AS table_name, count(*) AS row_count,
       count(DISTINCT nct_number) AS distinct_keys, count(*) FILTER (WHERE nct_number IS NULL) AS null_keys
FROM interventions
UNION ALL
SELECT 'staging' AS layer, 'locations' AS table_name, count(*) AS row_count,
       count(DISTINCT nct_number) AS distinct_keys, count(*) FILTER (WHERE nct_number IS NULL) AS null_keys
FROM locations
UNION ALL
SELECT 'staging' AS layer, 'primary_outcomes' AS table_name, count(*) AS row_count,
       count(DISTINCT nct_number) AS distinct_keys, count(*) FILTER (WHERE nct_number IS NULL) AS null_keys
FROM primary_outcomes
UNION ALL
SELECT 'staging' AS layer, 'secondary_outcomes' AS table_name, count(*) AS row_count,
       count(DISTINCT nct_number) AS distinct_keys, count(*) FILTER (WHERE nct_number IS NULL) AS null_keys
FROM secondary_outcomes
UNION ALL
SELECT 'staging' AS layer, 'other_outcomes' AS table_name, count(*) AS row_count,
       count(DISTINCT nct_number) AS distinct_keys, count(*) FILTER (WHERE nct_number IS NULL) AS null_keys
FROM other_outcomes
UNION ALL
SELECT 'staging' AS layer, 'responsible_parties' AS table_name, count(*) AS row_count,
       count(DISTINCT nct_number) AS distinct_keys, count(*) FILTER (WHERE nct_number IS NULL) AS null_keys
FROM responsible_parties
UNION ALL
SELECT 'staging' AS layer, 'cohort_trials' AS table_name, count(*) AS row_count,
       count(DISTINCT nct) AS distinct_keys, count(*) FILTER (WHERE nct IS NULL) AS null_keys
FROM cohort_trials
UNION ALL
SELECT 'modeled', 'clinical_studies_main', count(*), count(DISTINCT nct_number), count(*) FILTER (WHERE nct_number IS NULL)
FROM clinical_studies_main
UNION ALL
SELECT 'modeled', 'eligibility', count(*), count(DISTINCT nct_number), count(*) FILTER (WHERE nct_number IS NULL)
FROM clinical_studies_main
UNION ALL
SELECT 'modeled', 'arm_groups', count(*), count(DISTINCT nct_number), count(*) FILTER (WHERE nct_number IS NULL)
FROM arm_groups
UNION ALL
SELECT 'modeled', 'clinical_results', count(*), count(DISTINCT nct_number), count(*) FILTER (WHERE nct_number IS NULL)
FROM clinical_results
UNION ALL
SELECT 'modeled', 'collaborators', count(*), count(DISTINCT nct_number), count(*) FILTER (WHERE nct_number IS NULL)
FROM collaborators
UNION ALL
SELECT 'modeled', 'contacts', count(*), count(DISTINCT nct_number), count(*) FILTER (WHERE nct_number IS NULL)
FROM contacts
UNION ALL
SELECT 'modeled', 'contact_full', count(*), count(DISTINCT nct_number), count(*) FILTER (WHERE nct_number IS NULL)
FROM contacts
UNION ALL
SELECT 'modeled', 'interventions', count(*), count(DISTINCT nct_number), count(*) FILTER (WHERE nct_number IS NULL)
FROM interventions
UNION ALL
SELECT 'modeled', 'locations', count(*), count(DISTINCT nct_number), count(*) FILTER (WHERE nct_number IS NULL)
FROM locations
UNION ALL
SELECT 'modeled', 'responsible_parties', count(*), count(DISTINCT nct_number), count(*) FILTER (WHERE nct_number IS NULL)
FROM responsible_parties
UNION ALL
SELECT 'modeled', 'primary_outcomes', count(*), count(DISTINCT nct_number), count(*) FILTER (WHERE nct_number IS NULL)
FROM primary_outcomes
UNION ALL
SELECT 'modeled', 'secondary_outcomes', count(*), count(DISTINCT nct_number), count(*) FILTER (WHERE nct_number IS NULL)
FROM secondary_outcomes
UNION ALL
SELECT 'modeled', 'other_outcomes', count(*), count(DISTINCT nct_number), count(*) FILTER (WHERE nct_number IS NULL)
FROM other_outcomes
UNION ALL
SELECT 'modeled', 'cohort_trials', count(*), count(DISTINCT nct), count(*) FILTER (WHERE nct IS NULL)
FROM cohort_trials
UNION ALL
SELECT 'curated', 'clinical_studies_main', count(DISTINCT nct_number) + max(CASE WHEN nct_number IS NULL THEN 1 ELSE 0 END),
       count(DISTINCT nct_number), max(CASE WHEN nct_number IS NULL THEN 1 ELSE 0 END)
FROM clinical_studies_main
UNION ALL
SELECT 'curated', 'eligibility', count(DISTINCT nct_number) + max(CASE WHEN nct_number IS NULL THEN 1 ELSE 0 END),
       count(DISTINCT nct_number), max(CASE WHEN nct_number IS NULL THEN 1 ELSE 0 END)
FROM clinical_studies_main
UNION ALL
SELECT 'curated', 'arm_groups', count(DISTINCT nct_number) + max(CASE WHEN nct_number IS NULL THEN 1 ELSE 0 END),
       count(DISTINCT nct_number), max(CASE WHEN nct_number IS NULL THEN 1 ELSE 0 END)
FROM arm_groups
UNION ALL
SELECT 'curated', 'clinical_results', count(DISTINCT nct_number) + max(CASE WHEN nct_number IS NULL THEN 1 ELSE 0 END),
       count(DISTINCT nct_number), max(CASE WHEN nct_number IS NULL THEN 1 ELSE 0 END)
FROM clinical_results
UNION ALL
SELECT 'curated', 'collaborators', count(DISTINCT nct_number) + max(CASE WHEN nct_number IS NULL THEN 1 ELSE 0 END),
       count(DISTINCT nct_number), max(CASE WHEN nct_number IS NULL THEN 1 ELSE 0 END)
FROM collaborators
UNION ALL
SELECT 'curated', 'contacts', count(DISTINCT nct_number) + max(CASE WHEN nct_number IS NULL THEN 1 ELSE 0 END),
       count(DISTINCT nct_number), max(CASE WHEN nct_number IS NULL THEN 1 ELSE 0 END)
FROM contacts
UNION ALL
SELECT 'curated', 'interventions', count(DISTINCT nct_number) + max(CASE WHEN nct_number IS NULL THEN 1 ELSE 0 END),
       count(DISTINCT nct_number), max(CASE WHEN nct_number IS NULL THEN 1 ELSE 0 END)
FROM interventions
UNION ALL
SELECT 'curated', 'locations', count(DISTINCT nct_number) + max(CASE WHEN nct_number IS NULL THEN 1 ELSE 0 END),
       count(DISTINCT nct_number), max(CASE WHEN nct_number IS NULL THEN 1 ELSE 0 END)
FROM locations
UNION ALL
SELECT 'curated', 'responsible_parties', count(DISTINCT nct_number) + max(CASE WHEN nct_number IS NULL THEN 1 ELSE 0 END),
       count(DISTINCT nct_number), max(CASE WHEN nct_number IS NULL THEN 1 ELSE 0 END)
FROM responsible_parties
UNION ALL
SELECT 'curated', 'primary_outcomes', count(DISTINCT nct_number) + max(CASE WHEN nct_number IS NULL THEN 1 ELSE 0 END),
       count(DISTINCT nct_number), max(CASE WHEN nct_number IS NULL THEN 1 ELSE 0 END)
FROM primary_outcomes
UNION ALL
SELECT 'curated', 'secondary_outcomes', count(DISTINCT nct_number) + max(CASE WHEN nct_number IS NULL THEN 1 ELSE 0 END),
       count(DISTINCT nct_number), max(CASE WHEN nct_number IS NULL THEN 1 ELSE 0 END)
FROM secondary_outcomes
UNION ALL
SELECT 'curated', 'other_outcomes', count(DISTINCT nct_number) + max(CASE WHEN nct_number IS NULL THEN 1 ELSE 0 END),
       count(DISTINCT nct_number), max(CASE WHEN nct_number IS NULL THEN 1 ELSE 0 END)
FROM other_outcomes
UNION ALL
SELECT 'curated', 'cohort_trials', count(DISTINCT nct) + max(CASE WHEN nct IS NULL THEN 1 ELSE 0 END),
       count(DISTINCT nct), max(CASE WHEN nct IS NULL THEN 1 ELSE 0 END)
FROM cohort_trials
