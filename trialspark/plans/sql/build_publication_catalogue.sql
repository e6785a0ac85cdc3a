-- Every cited publication once, missing PubMed ids filled in from equal citations.
WITH given AS (
    SELECT nct_number, citation, pmid, true AS cites FROM study_references
    UNION ALL
    SELECT nct_number, citation, pmid, false FROM results_reference
),
compared AS (
    SELECT *, nullif(lower(regexp_replace(trim(citation, ' '), ' +', ' ', 'g')), '') AS text FROM given
),
kept AS (
    SELECT * FROM compared
    WHERE text IS DISTINCT FROM 'this study has not been published in the scientific literature.'
      AND (text IS NOT NULL OR pmid IS NOT NULL)
),
filled AS (
    SELECT nct_number, citation, cites, text,
           coalesce(pmid, CASE WHEN text IS NOT NULL THEN min(pmid) OVER (PARTITION BY text) END) AS pmid
    FROM kept
)
SELECT pmid, min(citation) AS citation, count(DISTINCT nct_number) FILTER (WHERE cites) AS cited_by,
       count(DISTINCT nct_number) FILTER (WHERE NOT cites) AS reported_by
FROM filled
GROUP BY pmid, CASE WHEN pmid IS NULL THEN text END
