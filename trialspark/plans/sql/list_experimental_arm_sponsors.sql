-- Experimental arms with their study's sponsor columns, over modeled tables.
WITH studies AS (SELECT nct_number, lead_sponsor_agency, lead_sponsor_agency_class,
                     overall_official_last_name AS official_full_name, overall_official_affiliation
              FROM clinical_studies_main)
SELECT a.nct_number, a.arm_group_label, a.arm_group_type, a.description, s.lead_sponsor_agency, s.lead_sponsor_agency_class, s.official_full_name, s.overall_official_affiliation
FROM studies s JOIN arm_groups a ON s.nct_number = a.nct_number
WHERE a.arm_group_type = 'Experimental'
ORDER BY a.serialid, a.nct_number NULLS FIRST, a.arm_group_label NULLS FIRST, a.arm_group_type NULLS FIRST,
         a.description NULLS FIRST, s.lead_sponsor_agency NULLS FIRST, s.lead_sponsor_agency_class NULLS FIRST, s.official_full_name NULLS FIRST, s.overall_official_affiliation NULLS FIRST
LIMIT 12
