-- Records and greatest update time (nested sub-counties included) published per bundle table.
WITH tables AS (SELECT * FROM (VALUES ('actions_to_safeguard_clients'), ('crisis_related_survivor_statuses'), ('displacement_statuses'), ('domestic_relations'), ('case_categories'), ('gbv_crises'), ('gbv_crisis_abductions'), ('gbv_locations'), ('gb_crises'), ('health_states'), ('impacts_of_violences'), ('incident_details_statuses'), ('medical_facilities'), ('medical_service_referrals'), ('perpetrator_statuses'), ('perptrator_occupations'), ('places_of_incidents'), ('political_events'), ('psychosocial_facilities'), ('psychosocial_referrals'), ('referrals'), ('referral_types'), ('roles_of_gbv_perpetrators'), ('safe_house_referrals'), ('security_service_referrals'), ('survivors_of_gbv_crises'), ('survivor_emotional_states_ends'), ('survivor_emotional_states_starts'), ('survivor_statuses'), ('vulnerabilities'), ('age_brackets'), ('case_sub_categories'), ('health_centers_contacts'), ('counties')) t(table_name)),
lookups AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY updated_at, id) AS rn
    FROM lookup_entries WHERE updated_at > TIMESTAMP '2000-01-01 00:00:00'
  ) WHERE rn <= 50000
),
s AS (SELECT * FROM sub_counties WHERE updated_at > TIMESTAMP '2000-01-01 00:00:00' ORDER BY updated_at, id LIMIT 5000),
c AS (SELECT * FROM counties WHERE updated_at > TIMESTAMP '2000-01-01 00:00:00' ORDER BY id LIMIT 5000),
bundle AS (
  SELECT table_name, updated_at AS m FROM lookups
  UNION ALL SELECT 'age_brackets', updated_at FROM (SELECT * FROM age_brackets WHERE updated_at > TIMESTAMP '2000-01-01 00:00:00' ORDER BY updated_at, id LIMIT 50000)
  UNION ALL SELECT 'case_sub_categories', updated_at FROM (SELECT * FROM case_sub_categories WHERE updated_at > TIMESTAMP '2000-01-01 00:00:00' ORDER BY updated_at, id LIMIT 50000)
  UNION ALL SELECT 'health_centers_contacts', updated_at FROM (SELECT * FROM health_centers_contacts WHERE updated_at > TIMESTAMP '2000-01-01 00:00:00' ORDER BY updated_at, id LIMIT 50000)
  UNION ALL SELECT 'counties', greatest(c.updated_at, coalesce((SELECT max(s.updated_at) FROM s WHERE s.county_id = c.id), c.updated_at)) FROM c
)
SELECT t.table_name, count(b.m) AS records, max(b.m) AS max_updated_at
FROM tables t LEFT JOIN bundle b ON b.table_name = t.table_name
GROUP BY t.table_name;
