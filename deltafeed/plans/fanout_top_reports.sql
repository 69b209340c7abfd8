-- The 100 reports with the most joined child rows, ties by smaller id.
WITH changed AS (
  SELECT * FROM gbv_incident_reports WHERE TRUE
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
counts AS (
  SELECT r.id,
         greatest((SELECT count(*) FROM gbv_nature_of_violences n WHERE n.case_id = r.id), 1)
         * greatest((SELECT count(*) FROM gbv_survivor_statuses s WHERE s.case_id = r.id), 1)
         * greatest((SELECT count(*) FROM gbv_survivors_datas v WHERE v.case_id = r.id), 1) AS joined_rows
  FROM gbv_incident_reports r
),
groups AS (SELECT id, count(*) AS feed_rows FROM grouped GROUP BY id)
SELECT c.id, CAST(c.joined_rows AS BIGINT) AS joined_rows, g.feed_rows
FROM counts c JOIN groups g ON g.id = c.id
ORDER BY c.joined_rows DESC, c.id LIMIT 100;
