-- uses: distinct_alerts
WITH marked AS (
    SELECT *, event_dt > lag(event_dt) OVER (PARTITION BY passport ORDER BY event_dt) + INTERVAL 24 HOUR AS starts_case
    FROM distinct_alerts
    WHERE passport IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts_case) OVER (PARTITION BY passport ORDER BY event_dt) AS case_number FROM marked
)
SELECT passport, min(event_dt) AS case_start, max(event_dt) AS case_end, count(*) AS alerts,
       count(DISTINCT trans_id) AS operations, string_agg(DISTINCT event_type, ',' ORDER BY event_type) AS rules
FROM numbered
GROUP BY passport, case_number
