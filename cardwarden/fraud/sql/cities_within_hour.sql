-- uses: located_facts
SELECT DISTINCT passport, event_dt, count(DISTINCT city) OVER (
    PARTITION BY passport ORDER BY event_dt RANGE BETWEEN INTERVAL 3599 SECOND PRECEDING AND CURRENT ROW) AS cities
FROM located_facts
WHERE city IS NOT NULL
QUALIFY cities > 1
