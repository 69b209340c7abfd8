-- Newest landed version per report with its number of distinct versions.
WITH d AS (SELECT DISTINCT * FROM incident_report_changes),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, landed_at DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS n
  FROM d
)
SELECT id, client_referred, survivor_access_justice, survivor_status_id, crisis_related_survivor_status_id, health_state_id, gbv_related_case, type_of_non_gbv_related, non_intervention, incident_date, category_id, sub_category_id, gbv_crisis_id, place_of_incident_id, details_of_incident_id, has_vulnerability, survivor_emotional_state_start_id, survivor_emotional_state_end_id, client_safe, explained_possible_consequence, client_consent_share_data, tlc_id, status, created_at, updated_at, landed_at, CAST(n AS INTEGER) AS versions FROM ranked WHERE rn = 1;
