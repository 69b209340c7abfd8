-- Reports per county and week, the mean of the eight weeks before, and whether the week is far above it.
WITH counties AS (
    SELECT DISTINCT case_id, county_id FROM gbv_survivors_datas
), weekly AS (
    SELECT county_id, CAST(date_trunc('week', incident_date) AS DATE) AS week, count(DISTINCT r.id) AS reports
    FROM gbv_incident_reports r LEFT JOIN counties c ON c.case_id = r.id
    WHERE incident_date IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT w.county_id, w.week, w.reports,
           CASE WHEN w.week >= (SELECT min(f.week) FROM weekly f WHERE f.county_id IS NOT DISTINCT FROM w.county_id) + 56
                THEN coalesce(sum(b.reports), 0) / 8 END AS baseline
    FROM weekly w
    LEFT JOIN weekly b ON b.county_id IS NOT DISTINCT FROM w.county_id AND b.week < w.week AND b.week >= w.week - 56
    GROUP BY w.county_id, w.week, w.reports
)
SELECT *, coalesce(reports >= 5 AND reports > baseline + 3 * sqrt(baseline), FALSE) AS surge FROM compared;
