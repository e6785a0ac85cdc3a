-- Curated collaborators: one whole modeled row per registry number,
-- the first in survivor order.
SELECT * FROM (
    SELECT nct_number,
       collaborator_agency,
       collaborator_agency_class,
       serialid
    FROM collaborators
)
QUALIFY row_number() OVER (
    PARTITION BY nct_number
    ORDER BY serialid NULLS LAST, collaborator_agency NULLS LAST, collaborator_agency_class NULLS LAST) = 1
