-- uses: city_changes
SELECT limit_minutes, count(passport) AS hops, count(DISTINCT passport) AS passports,
       count(DISTINCT (passport, event_dt::DATE)) FILTER (passport IS NOT NULL) AS passport_days
FROM (SELECT unnest([5, 15, 30, 60, 120, 360, 1440]) AS limit_minutes)
LEFT JOIN city_changes ON gap_seconds < limit_minutes * 60
GROUP BY limit_minutes
