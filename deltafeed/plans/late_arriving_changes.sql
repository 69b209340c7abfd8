-- Versions that landed after a newer version of the same report.
WITH v AS (SELECT DISTINCT id, updated_at, landed_at FROM incident_report_changes WHERE updated_at IS NOT NULL)
SELECT v.id, v.updated_at, v.landed_at, max(e.updated_at) AS newer_updated_at
FROM v JOIN incident_report_changes e
  ON e.id = v.id AND e.landed_at < v.landed_at AND e.updated_at > v.updated_at
GROUP BY v.id, v.updated_at, v.landed_at;
