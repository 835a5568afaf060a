WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS fact_number FROM fact_transactions
), judged AS (
    SELECT f.trans_date, f.amt,
           CASE WHEN f.trans_date IS NULL THEN 'no_date'
                WHEN count(c.card_num) = 0 THEN 'no_card'
                WHEN count(a.account_num) = 0 THEN 'no_account'
                WHEN count(p.client_id) = 0 THEN 'no_client'
                WHEN count(t.terminal_id) = 0 THEN 'no_terminal' ELSE 'linked' END AS status
    FROM numbered f
    LEFT JOIN dim_cards_hist c
        ON trim(c.card_num, ' ') = f.card_num AND c.deleted_flg = 'N' AND f.trans_date BETWEEN c.effective_from AND c.effective_to
    LEFT JOIN dim_accounts_hist a
        ON a.account_num = c.account_num AND a.deleted_flg = 'N' AND f.trans_date BETWEEN a.effective_from AND a.effective_to
    LEFT JOIN dim_clients_hist p
        ON p.client_id = a.client AND p.deleted_flg = 'N' AND f.trans_date BETWEEN p.effective_from AND p.effective_to
    LEFT JOIN dim_terminals_hist t
        ON t.terminal_id = f.terminal AND t.deleted_flg = 'N' AND f.trans_date BETWEEN t.effective_from AND t.effective_to
    GROUP BY f.fact_number, f.trans_date, f.amt
)
SELECT trans_date::DATE AS trans_day, status, count(*) AS operations,
       coalesce(sum(amt), 0)::DECIMAL(21, 2) AS amount
FROM judged
GROUP BY ALL
