-- The 5,000 oldest changed reports plus every further one sharing the last update time.
WITH c AS (SELECT * FROM gbv_incident_reports WHERE updated_at > TIMESTAMP '2021-01-01 00:00:00'),
top AS (SELECT updated_at FROM c ORDER BY updated_at, id LIMIT 5000),
b AS (SELECT count(*) AS n, max(updated_at) AS last FROM top)
SELECT c.* FROM c, b WHERE b.n < 5000 OR c.updated_at <= b.last;
