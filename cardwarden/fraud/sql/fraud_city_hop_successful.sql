-- uses: table_marks
WITH paired AS (
    SELECT p.passport_num AS passport, f.trans_id, f.trans_date AS event_dt, f.oper_result, t.terminal_city AS city,
           lead(t.terminal_city) OVER person AS next_city, lead(f.trans_date) OVER person AS next_dt
    FROM fact_transactions f
    JOIN bank_cards c ON trim(c.card_num, ' ') = f.card_num
    JOIN bank_accounts a ON a.account = c.account
    JOIN bank_clients p ON p.client_id = a.client
    LEFT JOIN dim_terminals_hist t
        ON t.terminal_id = f.terminal AND t.deleted_flg = 'N' AND f.trans_date BETWEEN t.effective_from AND t.effective_to
    WHERE f.trans_date IS NOT NULL AND p.passport_num IS NOT NULL
    WINDOW person AS (PARTITION BY p.passport_num ORDER BY f.trans_date, f.trans_id, t.terminal_city, f.oper_result)
)
SELECT passport, trans_id, event_dt, city, next_city
FROM paired
WHERE oper_result = 'SUCCESS' AND next_city <> city AND next_dt < event_dt + INTERVAL 1 HOUR
  AND event_dt::DATE = (SELECT report_day FROM table_marks)
