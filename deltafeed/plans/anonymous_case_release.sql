-- Consented cases in which no time, place, age and gender is shared by fewer than ten reports.
WITH natures AS (
    SELECT case_id, list_sort(list(DISTINCT nature_of_violence_id)) AS nature_of_violences
    FROM gbv_nature_of_violences WHERE nature_of_violence_id <> 0 GROUP BY case_id
), people AS (
    SELECT s.id, s.case_id, CAST(date_trunc('month', incident_date) AS DATE) AS month,
           CAST(date_trunc('year', incident_date) AS DATE) AS year, county_id,
           CAST(floor(age_estimate / 10) * 10 AS INT) AS age_group, nullif(lower(trim(gender, ' ')), '') AS gender, category_id
    FROM gbv_survivors_datas s JOIN gbv_incident_reports r ON r.id = s.case_id
    WHERE client_consent_share_data = 'yes'
), detail1 AS (
    SELECT *, count(DISTINCT case_id) OVER (PARTITION BY month, county_id, age_group, gender) AS reports FROM people
), detail2 AS (
    SELECT * EXCLUDE (reports), count(DISTINCT case_id) OVER (PARTITION BY year, county_id, age_group, gender) AS reports FROM detail1 WHERE reports < 10
), detail3 AS (
    SELECT * EXCLUDE (reports), count(DISTINCT case_id) OVER (PARTITION BY year, county_id, gender) AS reports FROM detail2 WHERE reports < 10
), detail4 AS (
    SELECT * EXCLUDE (reports), count(DISTINCT case_id) OVER (PARTITION BY year, gender) AS reports FROM detail3 WHERE reports < 10
), released AS (
    SELECT 1 AS detail, month AS period, county_id, age_group, gender, category_id, case_id FROM detail1 WHERE reports >= 10
    UNION ALL
    SELECT 2, year, county_id, age_group, gender, category_id, case_id FROM detail2 WHERE reports >= 10
    UNION ALL
    SELECT 3, year, county_id, NULL, gender, category_id, case_id FROM detail3 WHERE reports >= 10
    UNION ALL
    SELECT 4, year, NULL, NULL, gender, category_id, case_id FROM detail4 WHERE reports >= 10
)
SELECT detail, period, county_id, age_group, gender, category_id, coalesce(nature_of_violences, []) AS nature_of_violences
FROM released LEFT JOIN natures USING (case_id);
