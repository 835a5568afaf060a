WITH marked AS (
    SELECT *, trans_date > lag(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date) + INTERVAL 1800 SECOND AS starts_session
    FROM fact_transactions
    WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts_session) OVER (PARTITION BY card_num ORDER BY trans_date) AS session_number
    FROM marked
)
SELECT card_num, min(trans_date) AS session_start, max(trans_date) AS session_end, count(*) AS operations,
       count(*) FILTER (oper_result = 'REJECT') AS rejects, coalesce(sum(amt), 0)::DECIMAL(21, 2) AS amount
FROM numbered
GROUP BY card_num, session_number
