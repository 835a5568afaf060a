-- The four histories in one shape.
SELECT *, effective_to = TIMESTAMP '2999-12-31' AS is_open
FROM (
    SELECT 'dim_clients_hist' AS tablename, client_id AS entity_key, * EXCLUDE (client_id) FROM dim_clients_hist
    UNION ALL BY NAME
    SELECT 'dim_accounts_hist' AS tablename, account_num AS entity_key, * EXCLUDE (account_num) FROM dim_accounts_hist
    UNION ALL BY NAME
    SELECT 'dim_cards_hist' AS tablename, card_num AS entity_key, * EXCLUDE (card_num) FROM dim_cards_hist
    UNION ALL BY NAME
    SELECT 'dim_terminals_hist' AS tablename, terminal_id AS entity_key, * EXCLUDE (terminal_id) FROM dim_terminals_hist
)
