-- uses: table_marks
-- The three source tables in one shape, each row with its table's mark.
SELECT *, coalesce(update_dt, create_dt) AS change_dt
FROM (
    SELECT 'dim_clients_hist' AS tablename, client_id AS entity_key, * EXCLUDE (client_id),
           (SELECT clients_mark FROM table_marks) AS mark
    FROM bank_clients
    UNION ALL BY NAME
    SELECT 'dim_accounts_hist' AS tablename, account AS entity_key, * EXCLUDE (account),
           (SELECT accounts_mark FROM table_marks) AS mark
    FROM bank_accounts
    UNION ALL BY NAME
    SELECT 'dim_cards_hist' AS tablename, card_num AS entity_key, account AS account_num, create_dt, update_dt,
           (SELECT cards_mark FROM table_marks) AS mark
    FROM bank_cards
)
