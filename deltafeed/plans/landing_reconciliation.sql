-- Reports on which the source table and the newest landed versions disagree.
WITH landed AS (
    SELECT * FROM incident_report_changes
    QUALIFY rank() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, landed_at DESC) = 1
), compared AS (
    SELECT coalesce(s.id, l.id) AS id, bool_or(s.id IS NOT NULL) AS here, bool_or(l.id IS NOT NULL) AS there,
           max(s.updated_at) AS source_updated_at, max(l.updated_at) AS landed_updated_at,
           list_filter([
               CASE WHEN NOT bool_or(s.id IS NOT DISTINCT FROM l.id) THEN 'id' END,
               CASE WHEN NOT bool_or(s.client_referred IS NOT DISTINCT FROM l.client_referred) THEN 'client_referred' END,
               CASE WHEN NOT bool_or(s.survivor_access_justice IS NOT DISTINCT FROM l.survivor_access_justice) THEN 'survivor_access_justice' END,
               CASE WHEN NOT bool_or(s.survivor_status_id IS NOT DISTINCT FROM l.survivor_status_id) THEN 'survivor_status_id' END,
               CASE WHEN NOT bool_or(s.crisis_related_survivor_status_id IS NOT DISTINCT FROM l.crisis_related_survivor_status_id) THEN 'crisis_related_survivor_status_id' END,
               CASE WHEN NOT bool_or(s.health_state_id IS NOT DISTINCT FROM l.health_state_id) THEN 'health_state_id' END,
               CASE WHEN NOT bool_or(s.gbv_related_case IS NOT DISTINCT FROM l.gbv_related_case) THEN 'gbv_related_case' END,
               CASE WHEN NOT bool_or(s.type_of_non_gbv_related IS NOT DISTINCT FROM l.type_of_non_gbv_related) THEN 'type_of_non_gbv_related' END,
               CASE WHEN NOT bool_or(s.non_intervention IS NOT DISTINCT FROM l.non_intervention) THEN 'non_intervention' END,
               CASE WHEN NOT bool_or(s.incident_date IS NOT DISTINCT FROM l.incident_date) THEN 'incident_date' END,
               CASE WHEN NOT bool_or(s.category_id IS NOT DISTINCT FROM l.category_id) THEN 'category_id' END,
               CASE WHEN NOT bool_or(s.sub_category_id IS NOT DISTINCT FROM l.sub_category_id) THEN 'sub_category_id' END,
               CASE WHEN NOT bool_or(s.gbv_crisis_id IS NOT DISTINCT FROM l.gbv_crisis_id) THEN 'gbv_crisis_id' END,
               CASE WHEN NOT bool_or(s.place_of_incident_id IS NOT DISTINCT FROM l.place_of_incident_id) THEN 'place_of_incident_id' END,
               CASE WHEN NOT bool_or(s.details_of_incident_id IS NOT DISTINCT FROM l.details_of_incident_id) THEN 'details_of_incident_id' END,
               CASE WHEN NOT bool_or(s.has_vulnerability IS NOT DISTINCT FROM l.has_vulnerability) THEN 'has_vulnerability' END,
               CASE WHEN NOT bool_or(s.survivor_emotional_state_start_id IS NOT DISTINCT FROM l.survivor_emotional_state_start_id) THEN 'survivor_emotional_state_start_id' END,
               CASE WHEN NOT bool_or(s.survivor_emotional_state_end_id IS NOT DISTINCT FROM l.survivor_emotional_state_end_id) THEN 'survivor_emotional_state_end_id' END,
               CASE WHEN NOT bool_or(s.client_safe IS NOT DISTINCT FROM l.client_safe) THEN 'client_safe' END,
               CASE WHEN NOT bool_or(s.explained_possible_consequence IS NOT DISTINCT FROM l.explained_possible_consequence) THEN 'explained_possible_consequence' END,
               CASE WHEN NOT bool_or(s.client_consent_share_data IS NOT DISTINCT FROM l.client_consent_share_data) THEN 'client_consent_share_data' END,
               CASE WHEN NOT bool_or(s.tlc_id IS NOT DISTINCT FROM l.tlc_id) THEN 'tlc_id' END,
               CASE WHEN NOT bool_or(s.status IS NOT DISTINCT FROM l.status) THEN 'status' END,
               CASE WHEN NOT bool_or(s.created_at IS NOT DISTINCT FROM l.created_at) THEN 'created_at' END,
               CASE WHEN NOT bool_or(s.updated_at IS NOT DISTINCT FROM l.updated_at) THEN 'updated_at' END
           ], lambda x: x IS NOT NULL) AS differing
    FROM gbv_incident_reports s FULL JOIN landed l ON l.id = s.id
    GROUP BY ALL
)
SELECT id,
       CASE WHEN NOT there THEN 'not_landed' WHEN NOT here THEN 'not_in_source'
            WHEN source_updated_at IS NOT DISTINCT FROM landed_updated_at THEN 'values_differ'
            WHEN landed_updated_at IS NULL OR landed_updated_at < source_updated_at THEN 'landed_older'
            ELSE 'landed_newer' END AS state,
       source_updated_at, landed_updated_at,
       CASE WHEN here AND there THEN differing ELSE [] END AS differing_columns
FROM compared
WHERE NOT (here AND there) OR len(differing) > 0;
