-- Changed rows of every bundle table (50,000 oldest per table) as JSON payloads tagged with their table.
WITH lookups AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY updated_at, id) AS rn
    FROM lookup_entries WHERE updated_at > TIMESTAMP '2000-01-01 00:00:00'
  ) WHERE rn <= 50000
),
s AS (SELECT * FROM sub_counties WHERE updated_at > TIMESTAMP '2000-01-01 00:00:00' ORDER BY updated_at, id LIMIT 5000),
c AS (SELECT * FROM counties WHERE updated_at > TIMESTAMP '2000-01-01 00:00:00' ORDER BY id LIMIT 5000)
SELECT table_name, id, CAST(json_object('id', id, 'name', name, 'created_at', strftime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), 'updated_at', strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%gZ')) AS VARCHAR) AS payload FROM lookups
UNION ALL
SELECT 'age_brackets', id, CAST(json_object('id', id, 'created_at', strftime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), 'updated_at', strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%gZ'), 'min', min, 'max', max) AS VARCHAR) FROM (SELECT * FROM age_brackets WHERE updated_at > TIMESTAMP '2000-01-01 00:00:00' ORDER BY updated_at, id LIMIT 50000)
UNION ALL
SELECT 'case_sub_categories', id, CAST(json_object('id', id, 'created_at', strftime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), 'updated_at', strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%gZ'), 'sub_category_name', sub_category_name, 'case_category_id', case_category_id) AS VARCHAR) FROM (SELECT * FROM case_sub_categories WHERE updated_at > TIMESTAMP '2000-01-01 00:00:00' ORDER BY updated_at, id LIMIT 50000)
UNION ALL
SELECT 'health_centers_contacts', id, CAST(json_object('id', id, 'created_at', strftime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), 'updated_at', strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%gZ'), 'center_name', center_name, 'county_id', county_id, 'phone_number_1', phone_number_1, 'phone_number_2', phone_number_2, 'email_address', email_address) AS VARCHAR) FROM (SELECT * FROM health_centers_contacts WHERE updated_at > TIMESTAMP '2000-01-01 00:00:00' ORDER BY updated_at, id LIMIT 50000)
UNION ALL
SELECT 'counties', c.id, CAST(json_object('id', c.id, 'name', c.name, 'latitude', c.latitude, 'longitude', c.longitude,
       'created_at', strftime(c.created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), 'updated_at', strftime(c.updated_at, '%Y-%m-%dT%H:%M:%S.%gZ'),
       'subcounties', coalesce((SELECT to_json(list(json_object('id', s.id, 'name', s.subcounty, 'county_id', s.county_id, 'latitude', s.latitude, 'longitude', s.longitude, 'created_at', strftime(s.created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), 'updated_at', strftime(s.updated_at, '%Y-%m-%dT%H:%M:%S.%gZ')) ORDER BY s.updated_at, s.id)) FROM s WHERE s.county_id = c.id), '[]'::JSON)) AS VARCHAR)
FROM c;
