-- Curated responsible_parties: one whole modeled row per registry number,
-- the first in survivor order.
SELECT * FROM (
    SELECT nct_number,
       name_title,
       organization,
       type,
       investigator_affiliation,
       investigator_full_name,
       investigator_title,
       serialid
    FROM responsible_parties
)
QUALIFY row_number() OVER (
    PARTITION BY nct_number
    ORDER BY serialid NULLS LAST, name_title NULLS LAST, organization NULLS LAST, type NULLS LAST, investigator_affiliation NULLS LAST, investigator_full_name NULLS LAST, investigator_title NULLS LAST) = 1
