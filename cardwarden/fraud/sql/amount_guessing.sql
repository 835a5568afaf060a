-- uses: distinct_facts
SELECT card_num, trans_id, trans_date AS event_dt, amt,
       lag(trans_date, 3) OVER card AS first_dt, lag(amt, 3) OVER card AS first_amt
FROM distinct_facts
WHERE card_num IS NOT NULL AND trans_date IS NOT NULL AND amt IS NOT NULL
WINDOW card AS (PARTITION BY card_num ORDER BY trans_date, trans_id, amt, oper_result)
QUALIFY oper_result = 'SUCCESS'
    AND lag(oper_result, 1) OVER card = 'REJECT' AND lag(amt, 1) OVER card > amt
    AND lag(oper_result, 2) OVER card = 'REJECT' AND lag(amt, 2) OVER card > lag(amt, 1) OVER card
    AND lag(oper_result, 3) OVER card = 'REJECT' AND lag(amt, 3) OVER card > lag(amt, 2) OVER card
    AND trans_date <= first_dt + INTERVAL 1200 SECOND
