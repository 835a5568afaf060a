-- uses: file_days, table_marks
WITH delivered AS (
    SELECT kind, file_name, file_day
    FROM (SELECT 'transactions' AS kind, file_name FROM raw_transactions
          UNION ALL SELECT 'terminals', file_name FROM raw_terminals
          UNION ALL SELECT 'passport_blacklist', file_name FROM raw_blacklist)
    JOIN file_days USING (file_name)
    WHERE file_day > (SELECT terminals_mark FROM table_marks)
), expected AS (
    SELECT file_day, unnest(['transactions', 'terminals', 'passport_blacklist']) AS kind
    FROM (SELECT DISTINCT file_day FROM delivered)
)
SELECT file_day, kind, count(DISTINCT file_name) AS files, count(file_name) AS line_count,
       CASE files WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'several' END AS status
FROM expected LEFT JOIN delivered USING (file_day, kind)
GROUP BY file_day, kind
