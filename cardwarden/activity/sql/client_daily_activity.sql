-- uses: linked_facts
WITH daily AS (
    SELECT client_id, trans_date::DATE AS trans_day, count(*) AS operations,
           count(*) FILTER (oper_result = 'REJECT') AS rejects, count(DISTINCT card_num) AS cards,
           count(DISTINCT terminal) AS terminals, coalesce(sum(amt), 0)::DECIMAL(21, 2) AS amount
    FROM (SELECT DISTINCT client_id, trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal FROM linked_facts)
    GROUP BY ALL
)
SELECT *, coalesce(sum(operations) OVER week_before, 0)::BIGINT AS prior_operations,
       coalesce(sum(amount) OVER week_before, 0)::DECIMAL(21, 2) AS prior_amount,
       (trans_day - lag(trans_day) OVER (PARTITION BY client_id ORDER BY trans_day))::INT AS idle_days
FROM daily
WINDOW week_before AS (
    PARTITION BY client_id ORDER BY trans_day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
