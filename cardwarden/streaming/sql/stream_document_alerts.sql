-- uses: fraud_report_backfill
SELECT trans_id, event_dt, passport, fio, phone, event_type, report_dt
FROM fraud_report_backfill
WHERE event_type IN ('1', '2')
