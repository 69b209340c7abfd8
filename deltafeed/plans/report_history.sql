-- Every version of every report with the update time of the version after it.
WITH versions AS (
    SELECT *, TRUE AS landed FROM incident_report_changes
    UNION ALL
    SELECT *, NULL AS landed_at, FALSE AS landed FROM gbv_incident_reports
), kept AS (
    SELECT * FROM versions WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, updated_at
        ORDER BY landed DESC, landed_at DESC NULLS LAST,
                 id DESC NULLS LAST, client_referred DESC NULLS LAST, survivor_access_justice DESC NULLS LAST,
                 survivor_status_id DESC NULLS LAST, crisis_related_survivor_status_id DESC NULLS LAST,
                 health_state_id DESC NULLS LAST, gbv_related_case DESC NULLS LAST, type_of_non_gbv_related
                 DESC NULLS LAST, non_intervention DESC NULLS LAST, incident_date DESC NULLS LAST, category_id
                 DESC NULLS LAST, sub_category_id DESC NULLS LAST, gbv_crisis_id DESC NULLS LAST,
                 place_of_incident_id DESC NULLS LAST, details_of_incident_id DESC NULLS LAST,
                 has_vulnerability DESC NULLS LAST, survivor_emotional_state_start_id DESC NULLS LAST,
                 survivor_emotional_state_end_id DESC NULLS LAST, client_safe DESC NULLS LAST,
                 explained_possible_consequence DESC NULLS LAST, client_consent_share_data DESC NULLS LAST,
                 tlc_id DESC NULLS LAST, status DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC
                 NULLS LAST
    ) = 1
)
SELECT
    id, client_referred, survivor_access_justice, survivor_status_id, crisis_related_survivor_status_id,
    health_state_id, gbv_related_case, type_of_non_gbv_related, non_intervention, incident_date, category_id,
    sub_category_id, gbv_crisis_id, place_of_incident_id, details_of_incident_id, has_vulnerability,
    survivor_emotional_state_start_id, survivor_emotional_state_end_id, client_safe,
    explained_possible_consequence, client_consent_share_data, tlc_id, status, created_at, updated_at,
    lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to
FROM kept;
