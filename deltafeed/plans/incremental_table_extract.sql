-- Per plain lookup table, the 50,000 oldest rows changed after 2000-01-01.
SELECT table_name, id, name, created_at, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY updated_at, id) AS rn
  FROM lookup_entries WHERE updated_at > TIMESTAMP '2000-01-01 00:00:00'
) WHERE rn <= 50000;
