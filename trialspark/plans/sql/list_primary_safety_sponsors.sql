-- Primary outcomes flagged as safety issues with their study's sponsor columns, over modeled tables.
WITH studies AS (SELECT nct_number, lead_sponsor_agency, lead_sponsor_agency_class,
                     overall_official_last_name AS official_full_name, overall_official_affiliation
              FROM clinical_studies_main)
SELECT o.nct_number, o.measure, o.safety_issue, s.lead_sponsor_agency, s.lead_sponsor_agency_class, s.official_full_name, s.overall_official_affiliation
FROM studies s JOIN primary_outcomes o ON s.nct_number = o.nct_number
WHERE o.safety_issue = true
ORDER BY o.serialid, o.nct_number NULLS FIRST, o.measure NULLS FIRST, o.safety_issue NULLS FIRST, s.lead_sponsor_agency NULLS FIRST, s.lead_sponsor_agency_class NULLS FIRST, s.official_full_name NULLS FIRST, s.overall_official_affiliation NULLS FIRST
LIMIT 12
