-- uses: distinct_facts
SELECT DISTINCT card_num, trans_date AS event_dt, count(*) OVER recent AS operations,
       count(*) FILTER (oper_result = 'REJECT') OVER recent AS rejects,
       coalesce(sum(amt) OVER recent, 0)::DECIMAL(21, 2) AS amount
FROM distinct_facts
WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
WINDOW recent AS (PARTITION BY card_num ORDER BY trans_date RANGE BETWEEN INTERVAL 599 SECOND PRECEDING AND CURRENT ROW)
QUALIFY operations >= 5
