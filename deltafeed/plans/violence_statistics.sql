-- Distinct reports and survivors for every way to split by month, county and nature of violence.
WITH survivors AS (
    SELECT case_id, id AS survivor_id, county_id FROM gbv_survivors_datas
), natures AS (
    SELECT DISTINCT case_id, nullif(nature_of_violence_id, 0) AS nature_of_violence_id FROM gbv_nature_of_violences
), joined AS (
    SELECT r.id, CAST(date_trunc('month', r.incident_date) AS DATE) AS month,
           s.county_id, s.survivor_id, n.nature_of_violence_id
    FROM gbv_incident_reports r
    LEFT JOIN survivors s ON s.case_id = r.id
    LEFT JOIN natures n ON n.case_id = r.id
)
SELECT month, county_id, nature_of_violence_id,
       grouping(month) = 1 AS all_months, grouping(county_id) = 1 AS all_counties,
       grouping(nature_of_violence_id) = 1 AS all_natures,
       count(DISTINCT id) AS reports, count(DISTINCT survivor_id) AS survivors
FROM joined
GROUP BY CUBE (month, county_id, nature_of_violence_id);
