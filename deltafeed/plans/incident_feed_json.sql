-- Each uncapped data-feed row as one JSON record.
WITH changed AS (
  SELECT * FROM gbv_incident_reports WHERE updated_at > TIMESTAMP '2021-01-01 00:00:00'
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
)
SELECT id, nature_of_violence_id, CAST(json_object('id', id, 'client_referred', client_referred IS NOT DISTINCT FROM 'yes', 'survivor_access_justice', survivor_access_justice IS NOT DISTINCT FROM 'yes', 'survivor_status_id', survivor_status_id, 'crisis_related_survivor_status_id', crisis_related_survivor_status_id, 'health_state_id', health_state_id, 'gbv_related_case', gbv_related_case IS NOT DISTINCT FROM 'yes', 'type_of_non_gbv_related', type_of_non_gbv_related, 'non_intervention', non_intervention, 'incident_date', strftime(incident_date, '%Y-%m-%d'), 'category_id', category_id, 'sub_category_id', sub_category_id, 'gbv_crisis_id', gbv_crisis_id, 'place_of_incident_id', place_of_incident_id, 'details_of_incident_id', details_of_incident_id, 'has_vulnerability', has_vulnerability IS NOT DISTINCT FROM 'yes', 'survivor_emotional_state_start_id', survivor_emotional_state_start_id, 'survivor_emotional_state_end_id', survivor_emotional_state_end_id, 'client_safe', client_safe IS NOT DISTINCT FROM 'yes', 'explained_possible_consequence', explained_possible_consequence IS NOT DISTINCT FROM 'yes', 'client_consent_share_data', client_consent_share_data IS NOT DISTINCT FROM 'yes', 'tlc_id', tlc_id, 'status', status, 'created_at', strftime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), 'updated_at', strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%gZ'), 'age_estimate', age_estimate, 'gender', gender, 'county_id', county_id, 'sub_county_id', sub_county_id, 'ward_id', ward_id, 'nature_of_violence_id', nature_of_violence_id, 'nature_of_violences', nature_of_violences, 'survivor_statuses', survivor_statuses) AS VARCHAR) AS record
FROM grouped;
