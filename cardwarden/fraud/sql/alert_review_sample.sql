-- uses: distinct_alerts
SELECT *, count(*) OVER stratum AS population, population / least(population, 20) AS weight
FROM (SELECT DISTINCT report_dt, event_type, passport FROM distinct_alerts WHERE passport IS NOT NULL)
WINDOW stratum AS (PARTITION BY report_dt, event_type)
QUALIFY row_number() OVER (
    stratum ORDER BY sha256(strftime(report_dt, '%Y-%m-%d') || '|' || event_type || '|' || passport)) <= 20
