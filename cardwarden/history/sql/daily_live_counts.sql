-- uses: history_rows, table_marks
WITH calendar AS (
    SELECT unnest(['dim_clients_hist', 'dim_accounts_hist', 'dim_cards_hist', 'dim_terminals_hist']) AS tablename,
           (SELECT report_day::DATE FROM table_marks) - age::INT AS snapshot_day, age
    FROM range(366) ages(age)
), live AS (
    SELECT DISTINCT c.tablename, snapshot_day, entity_key
    FROM calendar c JOIN history_rows h
        ON h.tablename = c.tablename AND snapshot_day + TIME '23:59:59' BETWEEN effective_from AND effective_to
    WHERE deleted_flg = 'N' AND entity_key IS NOT NULL
), compared AS (
    SELECT tablename, snapshot_day, today.entity_key IS NOT NULL AS is_live, eve.entity_key IS NOT NULL AS was_live
    FROM live today
    FULL JOIN (SELECT * REPLACE (snapshot_day + 1 AS snapshot_day) FROM live) eve
        USING (tablename, snapshot_day, entity_key)
)
SELECT tablename, snapshot_day, count(*) FILTER (is_live) AS live_keys,
       count(*) FILTER (NOT was_live) AS gained, count(*) FILTER (NOT is_live) AS lost
FROM calendar LEFT JOIN compared USING (tablename, snapshot_day)
WHERE age < 365
GROUP BY tablename, snapshot_day
