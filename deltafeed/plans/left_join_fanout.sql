-- Per report, every pairing of a nature link with a status link.
SELECT r.id, n.nature_of_violence_id, s.survivor_status_id
FROM gbv_incident_reports r
LEFT JOIN gbv_nature_of_violences n ON n.case_id = r.id
LEFT JOIN gbv_survivor_statuses s ON s.case_id = r.id;
