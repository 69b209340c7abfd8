-- Rows per raw spelling of each flag and the boolean it becomes.
SELECT column_name, raw_value, count(*) AS rows, raw_value IS NOT DISTINCT FROM 'yes' AS as_boolean FROM (
  SELECT 'client_referred' AS column_name, client_referred AS raw_value FROM gbv_incident_reports
  UNION ALL SELECT 'survivor_access_justice', survivor_access_justice FROM gbv_incident_reports
  UNION ALL SELECT 'gbv_related_case', gbv_related_case FROM gbv_incident_reports
  UNION ALL SELECT 'has_vulnerability', has_vulnerability FROM gbv_incident_reports
  UNION ALL SELECT 'client_safe', client_safe FROM gbv_incident_reports
  UNION ALL SELECT 'explained_possible_consequence', explained_possible_consequence FROM gbv_incident_reports
  UNION ALL SELECT 'client_consent_share_data', client_consent_share_data FROM gbv_incident_reports
) GROUP BY column_name, raw_value;
