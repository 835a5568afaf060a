-- One row with the mark of each table, and the midnight of the day to report on.
SELECT coalesce(max(last_update) FILTER (tablename = 'dim_clients_hist'), TIMESTAMP '1900-01-01') AS clients_mark,
       coalesce(max(last_update) FILTER (tablename = 'dim_accounts_hist'), TIMESTAMP '1900-01-01') AS accounts_mark,
       coalesce(max(last_update) FILTER (tablename = 'dim_cards_hist'), TIMESTAMP '1900-01-01') AS cards_mark,
       coalesce(max(last_update) FILTER (tablename = 'dim_terminals_hist'), TIMESTAMP '1900-01-01') AS terminals_mark,
       coalesce(max(last_update) FILTER (tablename = 'fact_transactions'), TIMESTAMP '1900-01-01')::DATE::TIMESTAMP AS report_day
FROM meta_loading
