-- The 5,000 oldest reports changed after 2021-01-01, by (updated_at, id).
SELECT * FROM gbv_incident_reports WHERE updated_at > TIMESTAMP '2021-01-01 00:00:00' ORDER BY updated_at, id LIMIT 5000;
