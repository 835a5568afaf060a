-- uses: fraud_report, fraud_report_as_written
SELECT event_type, passport, event_dt,
       count(*) FILTER (is_corrected) AS corrected_rows,
       count(*) FILTER (NOT is_corrected) AS as_written_rows,
       CASE WHEN as_written_rows = 0 THEN 'only_corrected' WHEN corrected_rows = 0 THEN 'only_as_written'
            WHEN corrected_rows = as_written_rows THEN 'same' ELSE 'count_differs' END AS status
FROM (SELECT *, true AS is_corrected FROM fraud_report UNION ALL SELECT *, false FROM fraud_report_as_written)
GROUP BY event_type, passport, event_dt
