-- uses: distinct_alerts, distinct_facts
SELECT report_dt, event_type, count(*) AS alerts, coalesce(sum(amt), 0)::DECIMAL(21, 2) AS amount,
       count(DISTINCT passport) AS passports,
       count(DISTINCT passport) FILTER (report_dt = first_day) AS new_passports,
       count(*) / (SELECT count(*) FROM distinct_facts f WHERE f.trans_date::DATE = a.report_dt) AS alert_rate
FROM (SELECT *, min(report_dt) OVER (PARTITION BY passport) AS first_day FROM distinct_alerts) a
GROUP BY report_dt, event_type
