-- The report table as landed.
SELECT * FROM gbv_incident_reports;
