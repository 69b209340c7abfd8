-- Per feed table: rows waiting beyond the source 'central' cursor and whether one extract carries them.
WITH cur AS (
  SELECT f.feed, coalesce(max(r.max_updated_at), any_value(f.dflt)) AS cursor
  FROM (VALUES ('data', TIMESTAMP '2021-01-01 00:00:00'), ('meta', TIMESTAMP '2000-01-01 00:00:00')) f(feed, dflt)
  LEFT JOIN sync_receipts r ON r.source = 'central' AND r.feed = f.feed AND r.status = 'ok'
  GROUP BY f.feed
),
targets AS (
  SELECT * FROM (VALUES ('data', 'gbv_incident_reports', 5000), ('meta', 'actions_to_safeguard_clients', 50000), ('meta', 'crisis_related_survivor_statuses', 50000), ('meta', 'displacement_statuses', 50000), ('meta', 'domestic_relations', 50000), ('meta', 'case_categories', 50000), ('meta', 'gbv_crises', 50000), ('meta', 'gbv_crisis_abductions', 50000), ('meta', 'gbv_locations', 50000), ('meta', 'gb_crises', 50000), ('meta', 'health_states', 50000), ('meta', 'impacts_of_violences', 50000), ('meta', 'incident_details_statuses', 50000), ('meta', 'medical_facilities', 50000), ('meta', 'medical_service_referrals', 50000), ('meta', 'perpetrator_statuses', 50000), ('meta', 'perptrator_occupations', 50000), ('meta', 'places_of_incidents', 50000), ('meta', 'political_events', 50000), ('meta', 'psychosocial_facilities', 50000), ('meta', 'psychosocial_referrals', 50000), ('meta', 'referrals', 50000), ('meta', 'referral_types', 50000), ('meta', 'roles_of_gbv_perpetrators', 50000), ('meta', 'safe_house_referrals', 50000), ('meta', 'security_service_referrals', 50000), ('meta', 'survivors_of_gbv_crises', 50000), ('meta', 'survivor_emotional_states_ends', 50000), ('meta', 'survivor_emotional_states_starts', 50000), ('meta', 'survivor_statuses', 50000), ('meta', 'vulnerabilities', 50000),
    ('meta', 'age_brackets', 50000), ('meta', 'case_sub_categories', 50000), ('meta', 'health_centers_contacts', 50000),
    ('meta', 'counties', 5000), ('meta', 'sub_counties', 5000)) t(feed, table_name, cap)
),
stamps AS (
  SELECT 'data' AS feed, 'gbv_incident_reports' AS table_name, updated_at FROM gbv_incident_reports
  UNION ALL SELECT 'meta', table_name, updated_at FROM lookup_entries
  UNION ALL SELECT 'meta', 'age_brackets', updated_at FROM age_brackets
  UNION ALL SELECT 'meta', 'case_sub_categories', updated_at FROM case_sub_categories
  UNION ALL SELECT 'meta', 'health_centers_contacts', updated_at FROM health_centers_contacts
  UNION ALL SELECT 'meta', 'counties', updated_at FROM counties
  UNION ALL SELECT 'meta', 'sub_counties', updated_at FROM sub_counties
)
SELECT t.feed, t.table_name, c.cursor,
       count(s.updated_at) AS pending_rows, min(s.updated_at) AS oldest_pending, max(s.updated_at) AS newest_pending,
       CAST(t.cap AS INTEGER) AS cap, count(s.updated_at) > t.cap AS over_cap
FROM targets t JOIN cur c ON c.feed = t.feed
LEFT JOIN stamps s ON s.feed = t.feed AND s.table_name = t.table_name AND s.updated_at > c.cursor
GROUP BY t.feed, t.table_name, c.cursor, t.cap;
