-- The report table after upserting every landed version.
WITH cand AS (
  SELECT id, client_referred, survivor_access_justice, survivor_status_id, crisis_related_survivor_status_id, health_state_id, gbv_related_case, type_of_non_gbv_related, non_intervention, incident_date, category_id, sub_category_id, gbv_crisis_id, place_of_incident_id, details_of_incident_id, has_vulnerability, survivor_emotional_state_start_id, survivor_emotional_state_end_id, client_safe, explained_possible_consequence, client_consent_share_data, tlc_id, status, created_at, updated_at, 0 AS landed, CAST(NULL AS TIMESTAMP) AS landed_at FROM gbv_incident_reports
  UNION ALL
  SELECT id, client_referred, survivor_access_justice, survivor_status_id, crisis_related_survivor_status_id, health_state_id, gbv_related_case, type_of_non_gbv_related, non_intervention, incident_date, category_id, sub_category_id, gbv_crisis_id, place_of_incident_id, details_of_incident_id, has_vulnerability, survivor_emotional_state_start_id, survivor_emotional_state_end_id, client_safe, explained_possible_consequence, client_consent_share_data, tlc_id, status, created_at, updated_at, 1 AS landed, landed_at FROM incident_report_changes
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, landed DESC, landed_at DESC NULLS LAST) AS rn
  FROM cand
)
SELECT id, client_referred, survivor_access_justice, survivor_status_id, crisis_related_survivor_status_id, health_state_id, gbv_related_case, type_of_non_gbv_related, non_intervention, incident_date, category_id, sub_category_id, gbv_crisis_id, place_of_incident_id, details_of_incident_id, has_vulnerability, survivor_emotional_state_start_id, survivor_emotional_state_end_id, client_safe, explained_possible_consequence, client_consent_share_data, tlc_id, status, created_at, updated_at FROM ranked WHERE rn = 1;
