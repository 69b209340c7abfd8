-- Feed groups of reports changed after 2021-01-01 with their joined row counts.
WITH changed AS (SELECT * FROM gbv_incident_reports WHERE updated_at > TIMESTAMP '2021-01-01 00:00:00')
SELECT r.id, v.age_estimate, v.gender, v.county_id, v.sub_county_id, v.ward_id, n.nature_of_violence_id,
       count(*) AS joined_rows
FROM changed r
LEFT JOIN gbv_nature_of_violences n ON n.case_id = r.id
LEFT JOIN gbv_survivor_statuses s ON s.case_id = r.id
LEFT JOIN gbv_survivors_datas v ON v.case_id = r.id
GROUP BY r.id, v.age_estimate, v.gender, v.county_id, v.sub_county_id, v.ward_id, v.created_at, v.updated_at,
         n.nature_of_violence_id;
