SELECT f.trans_id, f.trans_date, f.card_num, f.amt, f.terminal, c.account_num, a.valid_to,
       p.client_id, p.passport_num, t.terminal_type, t.terminal_city
FROM fact_transactions f
LEFT JOIN dim_cards_hist c
    ON trim(c.card_num, ' ') = f.card_num AND c.deleted_flg = 'N' AND f.trans_date BETWEEN c.effective_from AND c.effective_to
LEFT JOIN dim_accounts_hist a
    ON a.account_num = c.account_num AND a.deleted_flg = 'N' AND f.trans_date BETWEEN a.effective_from AND a.effective_to
LEFT JOIN dim_clients_hist p
    ON p.client_id = a.client AND p.deleted_flg = 'N' AND f.trans_date BETWEEN p.effective_from AND p.effective_to
LEFT JOIN dim_terminals_hist t
    ON t.terminal_id = f.terminal AND t.deleted_flg = 'N' AND f.trans_date BETWEEN t.effective_from AND t.effective_to
