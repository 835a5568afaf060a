-- uses: distinct_facts
-- The features by which cards are put into segments.
SELECT card_num, avg(ln(amt)) AS log_amount,
       count(*) FILTER (oper_type IN ('WITHDRAW', 'DEPOSIT')) / count(*) AS cash_share,
       count(*) FILTER (hour(trans_date) < 6) / count(*) AS night_share
FROM distinct_facts
WHERE card_num IS NOT NULL AND trans_date IS NOT NULL AND amt > 0
GROUP BY card_num
HAVING count(*) >= 5
