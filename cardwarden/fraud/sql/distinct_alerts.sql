-- uses: fraud_report_backfill
SELECT DISTINCT * FROM fraud_report_backfill
