-- uses: linked_facts, blocked_passports
SELECT trans_id, event_dt, passport,
       CASE WHEN blocked_at <= event_dt THEN 'blocked' ELSE 'expired' END AS reason, blocked_at
FROM linked_facts LEFT JOIN blocked_passports USING (passport)
WHERE blocked_at <= event_dt OR passport_valid_to < report_dt
