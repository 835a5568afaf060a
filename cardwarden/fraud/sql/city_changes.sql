-- uses: located_facts
-- The distinct sightings whose person is next seen in another city, however much later.
SELECT *, lead(event_dt) OVER person AS next_dt, lead(city) OVER person AS next_city,
       date_diff('second', event_dt, next_dt) AS gap_seconds
FROM (SELECT DISTINCT passport, event_dt, trans_id, city FROM located_facts)
WINDOW person AS (PARTITION BY passport ORDER BY event_dt, trans_id, city)
QUALIFY next_city <> city
