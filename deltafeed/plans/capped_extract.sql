-- The first 5,000 counties by id changed after 2000-01-01.
SELECT * FROM counties WHERE updated_at > TIMESTAMP '2000-01-01 00:00:00' ORDER BY id LIMIT 5000;
