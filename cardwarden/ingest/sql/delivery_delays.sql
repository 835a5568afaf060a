-- uses: load_transactions, file_days
SELECT file_day, (file_day - trans_date::DATE)::INTEGER AS days_late,
       count(*) AS line_count,
       coalesce(sum(amt), 0)::DECIMAL(21, 2) AS amount,
       sum(count(*)) OVER (PARTITION BY file_day ORDER BY days_late)
           / sum(count(*)) OVER (PARTITION BY file_day) AS share_so_far
FROM load_transactions
JOIN file_days USING (file_name)
WHERE file_day IS NOT NULL AND trans_date IS NOT NULL
GROUP BY file_day, days_late
