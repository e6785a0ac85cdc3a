-- Drug interventions with their study's sponsor columns, over modeled tables.
WITH studies AS (SELECT nct_number, lead_sponsor_agency, lead_sponsor_agency_class,
                     overall_official_last_name AS official_full_name, overall_official_affiliation
              FROM clinical_studies_main)
SELECT i.nct_number, i.intervention_type, i.intervention_name, s.lead_sponsor_agency, s.lead_sponsor_agency_class, s.official_full_name, s.overall_official_affiliation
FROM studies s JOIN interventions i ON s.nct_number = i.nct_number
WHERE i.intervention_type = 'Drug'
ORDER BY i.serialid, i.nct_number NULLS FIRST, i.intervention_type NULLS FIRST, i.intervention_name NULLS FIRST, s.lead_sponsor_agency NULLS FIRST, s.lead_sponsor_agency_class NULLS FIRST, s.official_full_name NULLS FIRST, s.overall_official_affiliation NULLS FIRST
LIMIT 12
