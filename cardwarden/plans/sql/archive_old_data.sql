-- uses: table_marks, history_rows
WITH cut AS (SELECT report_day - INTERVAL 13 DAY AS cut FROM table_marks), placed AS (
    SELECT 'fact_transactions' AS tablename, trans_date < (FROM cut) AS is_old, trans_date::DATE AS row_day
    FROM fact_transactions
    UNION ALL
    SELECT tablename, effective_to + INTERVAL 1 SECOND <= (FROM cut), effective_to::DATE FROM history_rows
)
SELECT tablename, if(is_old, 'archive', 'live') AS store, row_day, count(*) AS row_count
FROM placed
GROUP BY ALL
