-- Could nct_number or rank key the staged study table?
SELECT 'nct_number' AS candidate_key, count(*) AS row_count, count(DISTINCT nct_number) AS distinct_values,
       count(DISTINCT nct_number) = count(*) AND count(nct_number) = count(*) AS is_unique
FROM clinical_studies_main
UNION ALL
SELECT 'rank', count(*), count(DISTINCT rank), count(DISTINCT rank) = count(*) AND count(rank) = count(*)
FROM clinical_studies_main
