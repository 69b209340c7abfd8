-- Child rows whose report does not exist, per table and case_id.
SELECT 'gbv_nature_of_violences' AS table_name, case_id, count(*) AS rows FROM gbv_nature_of_violences
WHERE case_id IS NOT NULL AND case_id NOT IN (SELECT id FROM gbv_incident_reports) GROUP BY case_id
UNION ALL
SELECT 'gbv_survivor_statuses' AS table_name, case_id, count(*) AS rows FROM gbv_survivor_statuses
WHERE case_id IS NOT NULL AND case_id NOT IN (SELECT id FROM gbv_incident_reports) GROUP BY case_id
UNION ALL
SELECT 'gbv_survivors_datas' AS table_name, case_id, count(*) AS rows FROM gbv_survivors_datas
WHERE case_id IS NOT NULL AND case_id NOT IN (SELECT id FROM gbv_incident_reports) GROUP BY case_id;
