-- uses: hopping_facts, table_marks
SELECT trans_id, city, next_city, gap_seconds, event_dt, passport, fio, phone, '3' AS event_type, report_dt
FROM hopping_facts
WHERE report_dt = (SELECT report_day FROM table_marks)
