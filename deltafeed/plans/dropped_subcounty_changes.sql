-- Changed sub-counties whose county is missing or unchanged.
SELECT s.id, s.county_id, CASE WHEN c.id IS NULL THEN 'county_missing' ELSE 'county_unchanged' END AS reason
FROM sub_counties s LEFT JOIN counties c ON c.id = s.county_id
WHERE s.updated_at > TIMESTAMP '2000-01-01 00:00:00' AND (c.id IS NULL OR c.updated_at IS NULL OR c.updated_at <= TIMESTAMP '2000-01-01 00:00:00');
