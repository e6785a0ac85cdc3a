-- Results citations of one PubMed article.
SELECT * FROM results_reference
WHERE pmid = 21518985
ORDER BY nct_number NULLS FIRST, citation NULLS FIRST, pmid NULLS FIRST, serialid NULLS FIRST, source_serialid NULLS FIRST
LIMIT 10
