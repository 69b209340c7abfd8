-- Per case_id of either link table: its nature and status ids without 0 and NULL, ascending.
WITH ids AS (
  SELECT case_id FROM gbv_nature_of_violences WHERE case_id IS NOT NULL
  UNION
  SELECT case_id FROM gbv_survivor_statuses WHERE case_id IS NOT NULL
),
nat AS (
  SELECT case_id, list_sort(list(nature_of_violence_id) FILTER (WHERE nature_of_violence_id IS NOT NULL AND nature_of_violence_id <> 0)) AS a
  FROM gbv_nature_of_violences GROUP BY case_id
),
sta AS (
  SELECT case_id, list_sort(list(survivor_status_id) FILTER (WHERE survivor_status_id IS NOT NULL AND survivor_status_id <> 0)) AS a
  FROM gbv_survivor_statuses GROUP BY case_id
)
SELECT ids.case_id, coalesce(nat.a, []::BIGINT[]) AS nature_ids, coalesce(sta.a, []::BIGINT[]) AS status_ids
FROM ids LEFT JOIN nat ON nat.case_id = ids.case_id LEFT JOIN sta ON sta.case_id = ids.case_id;
