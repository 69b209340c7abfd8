-- Survivor rows with the exported columns only.
SELECT case_id, age_estimate, gender, county_id, sub_county_id, ward_id FROM gbv_survivors_datas;
