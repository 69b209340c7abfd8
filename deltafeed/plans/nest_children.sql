-- Every county with all its sub-counties nested, ordered by (updated_at NULL first, id).
SELECT c.id, c.name, c.latitude, c.longitude, c.created_at, c.updated_at,
       coalesce((SELECT list({'id': s.id, 'name': s.subcounty, 'county_id': s.county_id, 'latitude': s.latitude, 'longitude': s.longitude, 'created_at': s.created_at, 'updated_at': s.updated_at} ORDER BY s.updated_at NULLS FIRST, s.id)
                 FROM sub_counties s WHERE s.county_id = c.id), []) AS subcounties
FROM counties c;
