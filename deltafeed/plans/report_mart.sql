-- Reports and survivors with names in place of ids.
WITH natures AS (
    SELECT case_id, list_sort(list(DISTINCT nature_of_violence_id)) AS ids
    FROM gbv_nature_of_violences WHERE nature_of_violence_id <> 0 GROUP BY case_id
), named AS (SELECT table_name, id, name FROM lookup_entries)
SELECT r.id, s.id AS survivor_id, r.incident_date, r.status, r.created_at, r.updated_at, r.tlc_id,
       r.client_referred IS NOT DISTINCT FROM 'yes' AS client_referred,
       r.survivor_access_justice IS NOT DISTINCT FROM 'yes' AS survivor_access_justice,
       r.gbv_related_case IS NOT DISTINCT FROM 'yes' AS gbv_related_case,
       r.has_vulnerability IS NOT DISTINCT FROM 'yes' AS has_vulnerability,
       r.client_safe IS NOT DISTINCT FROM 'yes' AS client_safe,
       r.explained_possible_consequence IS NOT DISTINCT FROM 'yes' AS explained_possible_consequence,
       r.client_consent_share_data IS NOT DISTINCT FROM 'yes' AS client_consent_share_data,
       l1.name AS survivor_status, l2.name AS crisis_related_survivor_status, l3.name AS health_state,
       l4.name AS category, sc.sub_category_name AS sub_category, l5.name AS gbv_crisis,
       l6.name AS place_of_incident, l7.name AS details_of_incident,
       l8.name AS survivor_emotional_state_start, l9.name AS survivor_emotional_state_end,
       coalesce(n.ids, []) AS nature_of_violences, s.age_estimate,
       coalesce((SELECT list_sort(list(b.id)) FROM age_brackets b
                 WHERE (b.min IS NULL OR b.min <= s.age_estimate) AND (b.max IS NULL OR s.age_estimate <= b.max)
                   AND s.age_estimate IS NOT NULL), []) AS age_bracket_ids,
       s.gender, c.name AS county, u.subcounty AS sub_county, s.ward_id
FROM gbv_incident_reports r
LEFT JOIN gbv_survivors_datas s ON s.case_id = r.id
LEFT JOIN natures n ON n.case_id = r.id
LEFT JOIN named l1 ON l1.table_name = 'survivor_statuses' AND l1.id = r.survivor_status_id
LEFT JOIN named l2 ON l2.table_name = 'crisis_related_survivor_statuses' AND l2.id = r.crisis_related_survivor_status_id
LEFT JOIN named l3 ON l3.table_name = 'health_states' AND l3.id = r.health_state_id
LEFT JOIN named l4 ON l4.table_name = 'case_categories' AND l4.id = r.category_id
LEFT JOIN case_sub_categories sc ON sc.id = r.sub_category_id
LEFT JOIN named l5 ON l5.table_name = 'gbv_crises' AND l5.id = r.gbv_crisis_id
LEFT JOIN named l6 ON l6.table_name = 'places_of_incidents' AND l6.id = r.place_of_incident_id
LEFT JOIN named l7 ON l7.table_name = 'incident_details_statuses' AND l7.id = r.details_of_incident_id
LEFT JOIN named l8 ON l8.table_name = 'survivor_emotional_states_starts' AND l8.id = r.survivor_emotional_state_start_id
LEFT JOIN named l9 ON l9.table_name = 'survivor_emotional_states_ends' AND l9.id = r.survivor_emotional_state_end_id
LEFT JOIN counties c ON c.id = s.county_id
LEFT JOIN sub_counties u ON u.id = s.sub_county_id;
