-- uses: fraud_report_backfill, table_marks
SELECT trans_id, event_dt, passport, fio, phone, event_type, report_dt
FROM fraud_report_backfill
WHERE event_type = '1' AND report_dt = (SELECT report_day FROM table_marks)
