-- Every report with each of its survivor rows, or one NULL row.
SELECT r.id, r.updated_at, v.id AS survivor_id, v.age_estimate, v.gender, v.county_id, v.sub_county_id, v.ward_id
FROM gbv_incident_reports r LEFT JOIN gbv_survivors_datas v ON v.case_id = r.id;
