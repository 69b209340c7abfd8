-- Reports changed strictly after 2021-01-01.
SELECT * FROM gbv_incident_reports WHERE updated_at > TIMESTAMP '2021-01-01 00:00:00';
