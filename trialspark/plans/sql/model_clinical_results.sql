-- Modeled clinical_results: every staged row, modeled columns in order.
SELECT nct_number,
       type,
       title,
       time_frame,
       safety_issue,
       results_population,
       serialid
FROM clinical_results
