-- Per case_id: every nature id of its link rows, repeats, 0 and NULL kept, NULL first.
SELECT case_id, list_sort(list(nature_of_violence_id), 'ASC', 'NULLS FIRST') AS nature_ids
FROM gbv_nature_of_violences WHERE case_id IS NOT NULL GROUP BY case_id;
