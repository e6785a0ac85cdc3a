-- Studies whose site-country list is exactly China, first ten by registry number.
SELECT nct_number, country FROM (
    SELECT nct_number, string_agg(DISTINCT facility_country, ', ' ORDER BY facility_country) AS country
    FROM locations
    WHERE nct_number IS NOT NULL AND facility_country IS NOT NULL
    GROUP BY nct_number
)
WHERE country = 'China'
ORDER BY nct_number
LIMIT 10
