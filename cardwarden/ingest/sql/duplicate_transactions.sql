SELECT trans_id, count(*) AS copies, count(DISTINCT f) AS variants,
       min(amt) AS min_amt, max(amt) AS max_amt,
       (sum(amt) - max(amt))::DECIMAL(21, 2) AS excess_amount
FROM fact_transactions f
WHERE trans_id IS NOT NULL
GROUP BY trans_id
HAVING count(*) > 1
