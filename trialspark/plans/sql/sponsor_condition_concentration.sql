-- Per cohort sponsor: trials, distinct conditions and the top condition's share.
WITH cohort AS (
    SELECT nct AS nct_number, sponsor, title, start_year, start_month, phase, condition
    FROM cohort_trials
    QUALIFY row_number() OVER (
        PARTITION BY nct
        ORDER BY sponsor NULLS LAST, title NULLS LAST, start_year NULLS LAST,
                 start_month NULLS LAST, phase NULLS LAST, condition NULLS LAST) = 1
),
per AS (SELECT sponsor, condition, count(*) AS n FROM cohort GROUP BY sponsor, condition)
SELECT sponsor, sum(n)::BIGINT AS trials, count(condition) AS distinct_conditions,
       coalesce(max(n) FILTER (WHERE condition IS NOT NULL), 0) / sum(n) AS top_condition_share
FROM per GROUP BY sponsor
