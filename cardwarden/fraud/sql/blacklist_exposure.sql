-- uses: linked_facts, blocked_passports
SELECT passport, blocked_at, count(*) AS operations, count(DISTINCT card_num) AS cards,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(21, 2) AS success_amount,
       max(trans_date) AS last_dt
FROM (SELECT DISTINCT passport, trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal FROM linked_facts)
JOIN blocked_passports USING (passport)
WHERE trans_date >= blocked_at
GROUP BY passport, blocked_at
