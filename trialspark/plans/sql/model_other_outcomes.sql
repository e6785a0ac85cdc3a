-- Modeled other_outcomes: every staged row, modeled columns in order.
SELECT nct_number,
       measure,
       time_frame,
       safety_issue,
       outcome_description AS description,
       serialid
FROM other_outcomes
