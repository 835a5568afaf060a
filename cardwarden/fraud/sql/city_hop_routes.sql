-- uses: city_changes
SELECT city AS from_city, next_city AS to_city, count(*) AS hops, count(DISTINCT passport) AS passports,
       min(gap_seconds) AS min_gap_seconds, median(gap_seconds) AS median_gap_seconds
FROM city_changes
WHERE gap_seconds < 3600
GROUP BY city, next_city
