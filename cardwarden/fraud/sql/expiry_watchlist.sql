-- uses: table_marks
WITH clients AS (
    SELECT * FROM dim_clients_hist WHERE deleted_flg = 'N' AND effective_to = TIMESTAMP '2999-12-31'
), accounts AS (
    SELECT * FROM dim_accounts_hist WHERE deleted_flg = 'N' AND effective_to = TIMESTAMP '2999-12-31'
), cards AS (
    SELECT trim(card_num, ' ') AS card_num, account_num
    FROM dim_cards_hist WHERE deleted_flg = 'N' AND effective_to = TIMESTAMP '2999-12-31'
), papers AS (
    SELECT 'passport' AS kind, client_id, passport_num AS document_num, passport_valid_to AS expires_at, account_num
    FROM clients LEFT JOIN accounts ON client = client_id
    UNION ALL
    SELECT 'contract', client_id, account_num, valid_to, account_num FROM clients JOIN accounts ON client = client_id
)
SELECT kind, client_id, document_num, expires_at,
       count(DISTINCT cards.card_num) AS cards, max(trans_date) AS last_used
FROM papers LEFT JOIN cards USING (account_num) LEFT JOIN fact_transactions USING (card_num)
WHERE expires_at BETWEEN (SELECT report_day FROM table_marks)
                     AND (SELECT report_day + INTERVAL 30 DAY FROM table_marks)
GROUP BY kind, client_id, document_num, expires_at
