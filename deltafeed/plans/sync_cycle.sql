-- One cycle for source 'central': a tie-complete data page after its cursor, then the uncapped metadata bundle after its cursor.
WITH RECURSIVE cur AS (
  SELECT f.feed, coalesce(max(r.max_updated_at), any_value(f.dflt)) AS cursor
  FROM (VALUES ('data', TIMESTAMP '2021-01-01 00:00:00'), ('meta', TIMESTAMP '2000-01-01 00:00:00')) f(feed, dflt)
  LEFT JOIN sync_receipts r ON r.source = 'central' AND r.feed = f.feed AND r.status = 'ok'
  GROUP BY f.feed
),
changed AS (
  SELECT * FROM gbv_incident_reports WHERE updated_at > (SELECT cursor FROM cur WHERE feed = 'data')
),
joined AS (
  SELECT r.*, v.age_estimate, v.gender, v.county_id, v.sub_county_id, v.ward_id,
         v.created_at AS survivor_created_at, v.updated_at AS survivor_updated_at,
         n.nature_of_violence_id AS nature_id, s.survivor_status_id AS status_id
  FROM changed r
  LEFT JOIN gbv_nature_of_violences n ON n.case_id = r.id
  LEFT JOIN gbv_survivor_statuses s ON s.case_id = r.id
  LEFT JOIN gbv_survivors_datas v ON v.case_id = r.id
),
grouped AS (
  SELECT id, client_referred, survivor_access_justice, survivor_status_id, crisis_related_survivor_status_id,
       health_state_id, gbv_related_case, type_of_non_gbv_related, non_intervention, incident_date, category_id,
       sub_category_id, gbv_crisis_id, place_of_incident_id, details_of_incident_id, has_vulnerability,
       survivor_emotional_state_start_id, survivor_emotional_state_end_id, client_safe,
       explained_possible_consequence, client_consent_share_data, tlc_id, status, created_at, updated_at,
         age_estimate, gender, county_id, sub_county_id, ward_id, survivor_created_at, survivor_updated_at,
         nature_id AS nature_of_violence_id,
         coalesce(list_sort(list(nature_id) FILTER (WHERE nature_id IS NOT NULL AND nature_id <> 0)), []::BIGINT[])
           AS nature_of_violences,
         coalesce(list_sort(list(status_id) FILTER (WHERE status_id IS NOT NULL AND status_id <> 0)), []::BIGINT[])
           AS survivor_statuses
  FROM joined
  GROUP BY id, client_referred, survivor_access_justice, survivor_status_id, crisis_related_survivor_status_id,
       health_state_id, gbv_related_case, type_of_non_gbv_related, non_intervention, incident_date, category_id,
       sub_category_id, gbv_crisis_id, place_of_incident_id, details_of_incident_id, has_vulnerability,
       survivor_emotional_state_start_id, survivor_emotional_state_end_id, client_safe,
       explained_possible_consequence, client_consent_share_data, tlc_id, status, created_at, updated_at,
         age_estimate, gender, county_id, sub_county_id, ward_id, survivor_created_at, survivor_updated_at, nature_id
),
page AS (SELECT * FROM grouped ORDER BY updated_at, id, nature_of_violence_id NULLS FIRST, county_id NULLS FIRST, sub_county_id NULLS FIRST,
         ward_id NULLS FIRST, age_estimate NULLS FIRST, gender NULLS FIRST, survivor_created_at NULLS FIRST,
         survivor_updated_at NULLS FIRST LIMIT 5000),
edge AS (SELECT count(*) AS n, max(updated_at) AS last FROM page),
sent AS (SELECT g.updated_at FROM grouped g, edge WHERE edge.n < 5000 OR g.updated_at <= edge.last),
lookups AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY updated_at, id) AS rn
    FROM lookup_entries WHERE updated_at > (SELECT cursor FROM cur WHERE feed = 'meta')
  ) 
),
s AS (SELECT * FROM sub_counties WHERE updated_at > (SELECT cursor FROM cur WHERE feed = 'meta') ORDER BY updated_at, id ),
c AS (SELECT * FROM counties WHERE updated_at > (SELECT cursor FROM cur WHERE feed = 'meta') ORDER BY id ),
bundle AS (
  SELECT table_name, updated_at AS m FROM lookups
  UNION ALL SELECT 'age_brackets', updated_at FROM (SELECT * FROM age_brackets WHERE updated_at > (SELECT cursor FROM cur WHERE feed = 'meta') ORDER BY updated_at, id )
  UNION ALL SELECT 'case_sub_categories', updated_at FROM (SELECT * FROM case_sub_categories WHERE updated_at > (SELECT cursor FROM cur WHERE feed = 'meta') ORDER BY updated_at, id )
  UNION ALL SELECT 'health_centers_contacts', updated_at FROM (SELECT * FROM health_centers_contacts WHERE updated_at > (SELECT cursor FROM cur WHERE feed = 'meta') ORDER BY updated_at, id )
  UNION ALL SELECT 'counties', greatest(c.updated_at, coalesce((SELECT max(s.updated_at) FROM s WHERE s.county_id = c.id), c.updated_at)) FROM c
)
SELECT 'data' AS feed, (SELECT cursor FROM cur WHERE feed = 'data') AS cursor_before, (SELECT count(*) FROM sent) AS rows_sent,
       coalesce((SELECT max(updated_at) FROM sent), (SELECT cursor FROM cur WHERE feed = 'data')) AS cursor_after
UNION ALL
SELECT 'meta', (SELECT cursor FROM cur WHERE feed = 'meta'), (SELECT count(*) FROM bundle),
       coalesce((SELECT max(m) FROM bundle), (SELECT cursor FROM cur WHERE feed = 'meta'));
