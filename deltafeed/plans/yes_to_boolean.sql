-- Each report's seven flags, true exactly for 'yes'.
SELECT id, client_referred IS NOT DISTINCT FROM 'yes' AS client_referred, survivor_access_justice IS NOT DISTINCT FROM 'yes' AS survivor_access_justice, gbv_related_case IS NOT DISTINCT FROM 'yes' AS gbv_related_case, has_vulnerability IS NOT DISTINCT FROM 'yes' AS has_vulnerability, client_safe IS NOT DISTINCT FROM 'yes' AS client_safe, explained_possible_consequence IS NOT DISTINCT FROM 'yes' AS explained_possible_consequence, client_consent_share_data IS NOT DISTINCT FROM 'yes' AS client_consent_share_data FROM gbv_incident_reports;
