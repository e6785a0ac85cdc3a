-- Study citations that are the stock not-published sentence.
SELECT * FROM study_references
WHERE citation = 'This study has not been published in the scientific literature.'
ORDER BY nct_number NULLS FIRST, citation NULLS FIRST, pmid NULLS FIRST, serialid NULLS FIRST, source_serialid NULLS FIRST
LIMIT 10
