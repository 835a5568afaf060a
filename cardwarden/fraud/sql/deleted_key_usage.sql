WITH versions AS (
    SELECT 'card' AS kind, trim(card_num, ' ') AS entity_key, effective_from, effective_to, deleted_flg
    FROM dim_cards_hist
    UNION ALL
    SELECT 'terminal', terminal_id, effective_from, effective_to, deleted_flg FROM dim_terminals_hist
), uses AS (
    SELECT 'card' AS kind, card_num AS entity_key, * FROM fact_transactions
    UNION
    SELECT 'terminal', terminal, * FROM fact_transactions
), while_deleted AS (
    SELECT u.*
    FROM uses u
    JOIN versions USING (kind, entity_key)
    WHERE trans_date BETWEEN effective_from AND effective_to
    GROUP BY ALL
    HAVING bool_or(deleted_flg = 'Y') AND NOT bool_or(deleted_flg = 'N')
)
SELECT kind, entity_key, count(*) AS operations,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(21, 2) AS success_amount,
       max(trans_date) AS last_dt
FROM while_deleted
GROUP BY kind, entity_key
