-- Every lookup row projected by its table's column spec, as a JSON payload.
SELECT table_name, id, CAST(json_object('id', id, 'name', name, 'created_at', strftime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), 'updated_at', strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%gZ')) AS VARCHAR) AS payload FROM lookup_entries
UNION ALL SELECT 'age_brackets', id, CAST(json_object('id', id, 'created_at', strftime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), 'updated_at', strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%gZ'), 'min', min, 'max', max) AS VARCHAR) FROM age_brackets
UNION ALL SELECT 'case_sub_categories', id, CAST(json_object('id', id, 'created_at', strftime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), 'updated_at', strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%gZ'), 'sub_category_name', sub_category_name, 'case_category_id', case_category_id) AS VARCHAR) FROM case_sub_categories
UNION ALL SELECT 'health_centers_contacts', id, CAST(json_object('id', id, 'created_at', strftime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), 'updated_at', strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%gZ'), 'center_name', center_name, 'county_id', county_id, 'phone_number_1', phone_number_1, 'phone_number_2', phone_number_2, 'email_address', email_address) AS VARCHAR) FROM health_centers_contacts;
