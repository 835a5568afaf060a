-- uses: linked_facts, hopping_facts, blacklist_entries
SELECT trans_id, terminal, amt, event_dt, passport, fio, phone, '1' AS event_type, report_dt
FROM linked_facts
WHERE passport IN (SELECT passport_num FROM blacklist_entries) OR passport_valid_to < report_dt
UNION ALL
SELECT trans_id, terminal, amt, event_dt, passport, fio, phone, '2', report_dt
FROM linked_facts
WHERE valid_to < report_dt
UNION ALL
SELECT trans_id, terminal, amt, event_dt, passport, fio, phone, '3', report_dt
FROM hopping_facts
