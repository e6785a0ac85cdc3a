-- Modeled primary_outcomes: every staged row, modeled columns in order.
SELECT nct_number,
       measure,
       time_frame,
       safety_issue,
       description,
       serialid
FROM primary_outcomes
