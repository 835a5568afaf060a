-- uses: load_transactions, file_days
SELECT file_name,
       count(*) AS line_count,
       count(good.line_no) AS accepted,
       count(*) - count(good.line_no) AS rejected,
       coalesce(sum(good.amt), 0)::DECIMAL(21, 2) AS amount,
       count(*) FILTER (good.trans_date < file_day) AS late,
       count(*) FILTER (good.trans_id IN (SELECT trans_id FROM fact_transactions)) AS already_loaded,
       min(good.trans_date) AS first_dt,
       max(good.trans_date) AS last_dt
FROM raw_transactions
JOIN file_days USING (file_name)
LEFT JOIN load_transactions good USING (file_name, line_no)
GROUP BY file_name
