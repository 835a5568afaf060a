-- uses: linked_facts, client_attribute_changes
WITH withdrawals AS (
    SELECT DISTINCT client_id, trans_id, trans_date, card_num, amt, terminal,
           (SELECT max(changed_at) FROM client_attribute_changes c
            WHERE c.client_id = f.client_id AND changed_at <= trans_date
              AND column_name IN ('phone', 'passport_num')) AS changed_at
    FROM linked_facts f
    WHERE oper_type = 'WITHDRAW' AND oper_result = 'SUCCESS'
)
SELECT client_id, changed_at, count(*) AS withdrawals,
       coalesce(sum(amt), 0)::DECIMAL(21, 2) AS amount, min(trans_date) AS first_dt
FROM withdrawals
WHERE trans_date < changed_at + INTERVAL 3 DAY
GROUP BY client_id, changed_at
