-- Studies that dropped a country, against those with sites there.
WITH lists AS (
    SELECT DISTINCT nct_number, lower(regexp_replace(trim(country, ' '), ' +', ' ', 'g')) AS list
    FROM removed_trial_location_countries WHERE nct_number IS NOT NULL AND country IS NOT NULL
),
pieces AS (
    SELECT nct_number, list, unnest(string_split(list, ', ')) AS piece, unnest(range(len(string_split(list, ', ')))) AS place FROM lists
),
named AS (
    SELECT *, count(*) FILTER (WHERE place = 0 OR NOT contains(piece, 'republic of'))
                  OVER (PARTITION BY nct_number, list ORDER BY place) AS name FROM pieces
),
dropped AS (
    SELECT DISTINCT nct_number, country
    FROM (SELECT nct_number, string_agg(piece, ', ' ORDER BY place) AS country FROM named GROUP BY nct_number, list, name)
),
sites AS (
    SELECT DISTINCT nct_number, lower(regexp_replace(trim(facility_country, ' '), ' +', ' ', 'g')) AS country
    FROM locations WHERE nct_number IS NOT NULL
)
SELECT country, count(d.nct_number) AS dropped, count(s.nct_number) AS with_sites,
       count(d.nct_number) / count(*) AS dropped_share
FROM dropped d FULL JOIN sites s USING (country, nct_number)
WHERE country <> '' GROUP BY country
