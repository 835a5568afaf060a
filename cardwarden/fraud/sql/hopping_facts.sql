-- uses: located_facts
-- The located facts, of all days, whose person's next one is in another city within the hour.
SELECT *, lead(city) OVER person AS next_city,
       date_diff('second', event_dt, lead(event_dt) OVER person) AS gap_seconds
FROM located_facts
WINDOW person AS (PARTITION BY passport ORDER BY event_dt, trans_id, city, fio, phone, terminal, amt)
QUALIFY next_city <> city AND gap_seconds < 3600
