SELECT DISTINCT *
FROM (
    SELECT trim(c.card_num, ' ') AS card_num, a.account_num, p.client_id, p.passport_num,
           greatest(c.effective_from, a.effective_from, p.effective_from) AS effective_from,
           least(c.effective_to, a.effective_to, p.effective_to) AS effective_to
    FROM dim_cards_hist c
    JOIN dim_accounts_hist a ON a.account_num = c.account_num
    JOIN dim_clients_hist p ON p.client_id = a.client
    WHERE c.deleted_flg = 'N' AND a.deleted_flg = 'N' AND p.deleted_flg = 'N'
      AND c.effective_from IS NOT NULL AND a.effective_from IS NOT NULL AND p.effective_from IS NOT NULL
)
WHERE effective_from <= effective_to
