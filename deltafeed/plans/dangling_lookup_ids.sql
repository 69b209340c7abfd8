-- Referenced lookup ids with no target row, with the number of referring rows.
WITH refs AS (
  SELECT 'gbv_incident_reports' AS table_name, 'survivor_status_id' AS column_name, 'survivor_statuses' AS target, survivor_status_id AS v FROM gbv_incident_reports WHERE survivor_status_id IS NOT NULL
  UNION ALL SELECT 'gbv_incident_reports', 'crisis_related_survivor_status_id', 'crisis_related_survivor_statuses', crisis_related_survivor_status_id FROM gbv_incident_reports WHERE crisis_related_survivor_status_id IS NOT NULL
  UNION ALL SELECT 'gbv_incident_reports', 'health_state_id', 'health_states', health_state_id FROM gbv_incident_reports WHERE health_state_id IS NOT NULL
  UNION ALL SELECT 'gbv_incident_reports', 'category_id', 'case_categories', category_id FROM gbv_incident_reports WHERE category_id IS NOT NULL
  UNION ALL SELECT 'gbv_incident_reports', 'sub_category_id', 'case_sub_categories', sub_category_id FROM gbv_incident_reports WHERE sub_category_id IS NOT NULL
  UNION ALL SELECT 'gbv_incident_reports', 'gbv_crisis_id', 'gbv_crises', gbv_crisis_id FROM gbv_incident_reports WHERE gbv_crisis_id IS NOT NULL
  UNION ALL SELECT 'gbv_incident_reports', 'place_of_incident_id', 'places_of_incidents', place_of_incident_id FROM gbv_incident_reports WHERE place_of_incident_id IS NOT NULL
  UNION ALL SELECT 'gbv_incident_reports', 'details_of_incident_id', 'incident_details_statuses', details_of_incident_id FROM gbv_incident_reports WHERE details_of_incident_id IS NOT NULL
  UNION ALL SELECT 'gbv_incident_reports', 'survivor_emotional_state_start_id', 'survivor_emotional_states_starts', survivor_emotional_state_start_id FROM gbv_incident_reports WHERE survivor_emotional_state_start_id IS NOT NULL
  UNION ALL SELECT 'gbv_incident_reports', 'survivor_emotional_state_end_id', 'survivor_emotional_states_ends', survivor_emotional_state_end_id FROM gbv_incident_reports WHERE survivor_emotional_state_end_id IS NOT NULL
  UNION ALL SELECT 'gbv_survivors_datas', 'county_id', 'counties', county_id FROM gbv_survivors_datas WHERE county_id IS NOT NULL
  UNION ALL SELECT 'gbv_survivors_datas', 'sub_county_id', 'sub_counties', sub_county_id FROM gbv_survivors_datas WHERE sub_county_id IS NOT NULL
),
keys AS (
  SELECT table_name AS target, id FROM lookup_entries
  UNION ALL SELECT 'case_sub_categories', id FROM case_sub_categories
  UNION ALL SELECT 'counties', id FROM counties
  UNION ALL SELECT 'sub_counties', id FROM sub_counties
)
SELECT table_name, column_name, v AS missing_id, count(*) AS rows
FROM refs WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.target = refs.target AND k.id = refs.v)
GROUP BY table_name, column_name, v;
