-- One row per changed report and distinct survivor tuple, with full child id lists.
WITH changed AS (SELECT * FROM gbv_incident_reports WHERE updated_at > TIMESTAMP '2021-01-01 00:00:00'),
nat AS (
  SELECT case_id, list_sort(list(nature_of_violence_id) FILTER (WHERE nature_of_violence_id IS NOT NULL AND nature_of_violence_id <> 0)) AS a
  FROM gbv_nature_of_violences GROUP BY case_id
),
sta AS (
  SELECT case_id, list_sort(list(survivor_status_id) FILTER (WHERE survivor_status_id IS NOT NULL AND survivor_status_id <> 0)) AS a
  FROM gbv_survivor_statuses GROUP BY case_id
),
sur AS (SELECT DISTINCT case_id, age_estimate, gender, county_id, sub_county_id, ward_id FROM gbv_survivors_datas)
SELECT id,
       client_referred IS NOT DISTINCT FROM 'yes' AS client_referred,
       survivor_access_justice IS NOT DISTINCT FROM 'yes' AS survivor_access_justice,
       survivor_status_id,
       crisis_related_survivor_status_id,
       health_state_id,
       gbv_related_case IS NOT DISTINCT FROM 'yes' AS gbv_related_case,
       type_of_non_gbv_related,
       non_intervention,
       incident_date,
       category_id,
       sub_category_id,
       gbv_crisis_id,
       place_of_incident_id,
       details_of_incident_id,
       has_vulnerability IS NOT DISTINCT FROM 'yes' AS has_vulnerability,
       survivor_emotional_state_start_id,
       survivor_emotional_state_end_id,
       client_safe IS NOT DISTINCT FROM 'yes' AS client_safe,
       explained_possible_consequence IS NOT DISTINCT FROM 'yes' AS explained_possible_consequence,
       client_consent_share_data IS NOT DISTINCT FROM 'yes' AS client_consent_share_data,
       tlc_id,
       status,
       created_at,
       updated_at,
       sur.age_estimate, sur.gender, sur.county_id, sur.sub_county_id, sur.ward_id,
       coalesce(nat.a, []::BIGINT[]) AS nature_of_violences, coalesce(sta.a, []::BIGINT[]) AS survivor_statuses
FROM changed r
LEFT JOIN sur ON sur.case_id = r.id
LEFT JOIN nat ON nat.case_id = r.id
LEFT JOIN sta ON sta.case_id = r.id;
