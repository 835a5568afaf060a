-- uses: city_changes
SELECT passport, event_dt, trans_id, city, next_dt, next_city FROM city_changes WHERE gap_seconds < 3600
