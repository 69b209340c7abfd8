-- How long reports stay in each status at each desk, and how often they fall back into it.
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
), spelled AS (
    SELECT id, tlc_id, updated_at, nullif(lower(trim(status, ' ')), '') AS status FROM kept
), compared AS (
    SELECT *, lag(status) OVER timeline IS DISTINCT FROM status OR row_number() OVER timeline = 1 AS enters
    FROM spelled WINDOW timeline AS (PARTITION BY id ORDER BY updated_at)
), stays AS (
    SELECT tlc_id, status, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) - updated_at AS length,
           row_number() OVER (PARTITION BY id, status ORDER BY updated_at) > 1 AS returned
    FROM compared WHERE enters
)
SELECT tlc_id, status, count(length) AS ended_stays, count(*) - count(length) AS running_stays,
       count(*) FILTER (returned) AS returned_stays, median(epoch(length)) / 86400 AS median_days
FROM stays GROUP BY tlc_id, status;
