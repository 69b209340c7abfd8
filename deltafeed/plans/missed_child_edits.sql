-- Reports at or before the cursor with a child row changed after it.
WITH edits AS (
  SELECT case_id, 'gbv_nature_of_violences' AS t, updated_at FROM gbv_nature_of_violences WHERE updated_at > TIMESTAMP '2021-01-01 00:00:00'
  UNION ALL
  SELECT case_id, 'gbv_survivor_statuses', updated_at FROM gbv_survivor_statuses WHERE updated_at > TIMESTAMP '2021-01-01 00:00:00'
  UNION ALL
  SELECT case_id, 'gbv_survivors_datas', updated_at FROM gbv_survivors_datas WHERE updated_at > TIMESTAMP '2021-01-01 00:00:00'
)
SELECT r.id, r.updated_at, max(e.updated_at) AS latest_child_updated_at, list_sort(list(DISTINCT e.t)) AS child_tables
FROM gbv_incident_reports r JOIN edits e ON e.case_id = r.id
WHERE r.updated_at IS NULL OR r.updated_at <= TIMESTAMP '2021-01-01 00:00:00'
GROUP BY r.id, r.updated_at;
