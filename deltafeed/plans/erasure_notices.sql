-- Reports that were sent and must be erased by the receiver, and why.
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
), cursor AS (
    SELECT coalesce(max(max_updated_at), TIMESTAMP '2021-01-01 00:00:00') AS sent_until
    FROM sync_receipts WHERE source = 'central' AND feed = 'data' AND status = 'ok'
), judged AS (
    SELECT id, updated_at, coalesce(client_consent_share_data = 'yes', FALSE) AS consents,
           updated_at > TIMESTAMP '2021-01-01 00:00:00' AND updated_at <= (SELECT sent_until FROM cursor) AS sent
    FROM kept
), summed AS (
    SELECT id, max(updated_at) FILTER (sent) AS last_sent_at, arg_max(consents, updated_at) AS consents_now,
           max(updated_at) FILTER (consents) AS last_consent
    FROM judged GROUP BY id
), refused AS (
    SELECT j.id, min(j.updated_at) AS refused_since
    FROM judged j JOIN summed s ON s.id = j.id AND (s.last_consent IS NULL OR j.updated_at > s.last_consent)
    GROUP BY j.id
), reasons AS (
    SELECT s.id, last_sent_at, refused_since,
           CASE WHEN s.id NOT IN (SELECT id FROM gbv_incident_reports) THEN 'deleted'
                WHEN last_consent IS NULL THEN 'never_given'
                WHEN NOT consents_now THEN 'withdrawn' END AS reason
    FROM summed s LEFT JOIN refused r ON r.id = s.id
    WHERE last_sent_at IS NOT NULL
)
SELECT id, reason, last_sent_at, CASE WHEN reason <> 'deleted' THEN refused_since END AS refused_since
FROM reasons WHERE reason IS NOT NULL;
