-- Each fact with every version of its card, account and client, and whether all three were in force.
SELECT f.*, f.trans_date AS event_dt, f.trans_date::DATE::TIMESTAMP AS report_dt,
       a.account_num, a.valid_to, p.client_id, p.passport_num AS passport, p.passport_valid_to, p.phone,
       concat(p.last_name, ' ', p.first_name, ' ', p.patronymic) AS fio,
       c.deleted_flg = 'N' AND f.trans_date BETWEEN c.effective_from AND c.effective_to
           AND a.deleted_flg = 'N' AND f.trans_date BETWEEN a.effective_from AND a.effective_to
           AND p.deleted_flg = 'N' AND f.trans_date BETWEEN p.effective_from AND p.effective_to AS in_force
FROM fact_transactions f
JOIN dim_cards_hist c ON trim(c.card_num, ' ') = f.card_num
JOIN dim_accounts_hist a ON a.account_num = c.account_num
JOIN dim_clients_hist p ON p.client_id = a.client
