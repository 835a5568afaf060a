-- uses: history_rows
WITH in_force AS (
    SELECT * FROM history_rows
    WHERE deleted_flg = 'N' AND TIMESTAMP '2024-02-15 12:00:00' BETWEEN effective_from AND effective_to
)
SELECT p.entity_key AS client_id,
       count(DISTINCT a.entity_key) AS accounts,
       count(DISTINCT a.entity_key) FILTER (a.valid_to < TIMESTAMP '2024-02-15') AS ended_accounts,
       count(DISTINCT c.entity_key) AS cards
FROM in_force p
LEFT JOIN in_force a ON a.tablename = 'dim_accounts_hist' AND a.client = p.entity_key
LEFT JOIN in_force c ON c.tablename = 'dim_cards_hist' AND c.account_num = a.entity_key
WHERE p.tablename = 'dim_clients_hist'
GROUP BY p.entity_key
