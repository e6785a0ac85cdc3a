-- Pairs of organization names by the weight of their common three-character parts.
WITH given AS (
    SELECT lead_sponsor_agency AS name FROM clinical_studies_main
    UNION SELECT overall_official_affiliation FROM clinical_studies_main
    UNION SELECT collaborator_agency FROM collaborators
    UNION SELECT organization FROM responsible_parties
    UNION SELECT investigator_affiliation FROM responsible_parties
    UNION SELECT sponsor FROM cohort_trials
),
names AS (
    SELECT DISTINCT regexp_replace(trim(translate(lower(name), ',.', ''), ' '), ' +', ' ', 'g') AS name FROM given
),
parts AS (
    SELECT DISTINCT name, substring(name, i, 3) AS part
    FROM (SELECT name, unnest(range(1, length(name) - 1)) AS i FROM names WHERE length(name) >= 3)
),
weighted AS (
    SELECT name, part, ln((SELECT count(DISTINCT name) FROM parts) / count(*) OVER (PARTITION BY part)) AS weight FROM parts
),
totals AS (SELECT name, sum(weight) AS whole FROM weighted GROUP BY name),
shared AS (
    SELECT a.name AS name_a, b.name AS name_b, sum(a.weight) AS common
    FROM weighted a JOIN weighted b ON a.part = b.part AND a.name < b.name GROUP BY a.name, b.name
)
SELECT name_a, name_b, common / (a.whole + b.whole - common) AS similarity
FROM shared JOIN totals a ON a.name = name_a JOIN totals b ON b.name = name_b
WHERE common >= 0.7 * (a.whole + b.whole - common)
