-- Curated contacts: one whole modeled row per registry number,
-- the first in survivor order.
SELECT * FROM (
    SELECT nct_number,
       last_name,
       phone,
       phone_ext,
       email,
       serialid
    FROM contacts
)
QUALIFY row_number() OVER (
    PARTITION BY nct_number
    ORDER BY serialid NULLS LAST, last_name NULLS LAST, phone NULLS LAST, phone_ext NULLS LAST, email NULLS LAST) = 1
