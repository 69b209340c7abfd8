-- Sub-counties with the published columns, subcounty renamed name.
SELECT id, subcounty AS name, county_id, latitude, longitude, created_at, updated_at FROM sub_counties;
