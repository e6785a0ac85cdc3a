-- Studies whose stored list of removed countries is exactly United Kingdom.
SELECT * FROM removed_trial_location_countries
WHERE country = 'United Kingdom'
ORDER BY nct_number NULLS FIRST, country NULLS FIRST, serialid NULLS FIRST, source_serialid NULLS FIRST
LIMIT 10
