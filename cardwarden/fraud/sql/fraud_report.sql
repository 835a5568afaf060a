-- uses: fraud_report_backfill, table_marks
SELECT event_dt, passport, fio, phone, event_type, report_dt
FROM fraud_report_backfill
WHERE report_dt = (SELECT report_day FROM table_marks)
