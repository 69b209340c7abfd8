-- Feed-source rows without an update time.
SELECT 'gbv_incident_reports' AS table_name, id FROM gbv_incident_reports WHERE updated_at IS NULL
UNION ALL SELECT 'counties', id FROM counties WHERE updated_at IS NULL
UNION ALL SELECT 'sub_counties', id FROM sub_counties WHERE updated_at IS NULL
UNION ALL SELECT 'age_brackets', id FROM age_brackets WHERE updated_at IS NULL
UNION ALL SELECT 'case_sub_categories', id FROM case_sub_categories WHERE updated_at IS NULL
UNION ALL SELECT 'health_centers_contacts', id FROM health_centers_contacts WHERE updated_at IS NULL
UNION ALL SELECT table_name, id FROM lookup_entries WHERE updated_at IS NULL;
