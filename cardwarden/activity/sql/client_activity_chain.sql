SELECT p.client_id, a.account, trim(c.card_num, ' ') AS card_num, f.trans_id, f.trans_date, f.amt, t.terminal_city
FROM bank_clients p
LEFT JOIN bank_accounts a ON a.client = p.client_id
LEFT JOIN bank_cards c ON c.account = a.account
LEFT JOIN fact_transactions f ON f.card_num = trim(c.card_num, ' ')
LEFT JOIN dim_terminals_hist t
    ON t.terminal_id = f.terminal AND t.deleted_flg = 'N' AND f.trans_date BETWEEN t.effective_from AND t.effective_to
