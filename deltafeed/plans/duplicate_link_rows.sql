-- Link rows repeated for the same (case_id, linked id).
SELECT 'gbv_nature_of_violences' AS table_name, case_id, nature_of_violence_id AS linked_id, count(*) AS copies
FROM gbv_nature_of_violences GROUP BY case_id, nature_of_violence_id HAVING count(*) > 1
UNION ALL
SELECT 'gbv_survivor_statuses', case_id, survivor_status_id, count(*)
FROM gbv_survivor_statuses GROUP BY case_id, survivor_status_id HAVING count(*) > 1;
