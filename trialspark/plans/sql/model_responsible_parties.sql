-- Modeled responsible_parties: every staged row, modeled columns in order.
SELECT nct_number,
       name_title,
       organization,
       type,
       investigator_affiliation,
       investigator_full_name,
       investigator_title,
       serialid
FROM responsible_parties
