-- Changed counties with their changed sub-counties (each capped at 5,000) nested inside.
WITH c AS (SELECT * FROM counties WHERE updated_at > TIMESTAMP '2000-01-01 00:00:00' ORDER BY id LIMIT 5000),
s AS (SELECT * FROM sub_counties WHERE updated_at > TIMESTAMP '2000-01-01 00:00:00' ORDER BY updated_at, id LIMIT 5000)
SELECT c.id, c.name, c.latitude, c.longitude, c.created_at, c.updated_at,
       coalesce((SELECT list({'id': s.id, 'name': s.subcounty, 'county_id': s.county_id, 'latitude': s.latitude, 'longitude': s.longitude, 'created_at': s.created_at, 'updated_at': s.updated_at} ORDER BY s.updated_at, s.id) FROM s WHERE s.county_id = c.id), []) AS subcounties
FROM c;
