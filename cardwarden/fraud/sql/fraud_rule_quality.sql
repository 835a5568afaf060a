-- uses: fraud_report_backfill
WITH operations AS (
    SELECT DISTINCT trans_id, trans_date::DATE::TIMESTAMP AS report_dt, verdict
    FROM fact_transactions
    LEFT JOIN (
        FROM alert_verdicts
        QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY decided_at DESC NULLS LAST, verdict_id DESC) = 1
    ) USING (trans_id)
    WHERE trans_id IS NOT NULL AND trans_date IS NOT NULL
), counted AS (
    SELECT report_dt, coalesce(event_type, 'none') AS event_type, count(*) AS operations,
           count(*) FILTER (verdict = 'CONFIRMED') AS confirmed,
           count(*) FILTER (verdict = 'DISMISSED') AS dismissed
    FROM operations
    LEFT JOIN (SELECT DISTINCT trans_id, report_dt, event_type FROM fraud_report_backfill) USING (trans_id, report_dt)
    GROUP BY ALL
)
SELECT *, confirmed / nullif(confirmed + dismissed, 0) AS hit_rate,
       confirmed / (SELECT nullif(count(*), 0) FROM operations o
                    WHERE o.report_dt = c.report_dt AND verdict = 'CONFIRMED') AS fraud_share
FROM counted c
