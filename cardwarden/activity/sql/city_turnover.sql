-- uses: facts_with_city
SELECT (grouping(trans_day) + grouping(city) + grouping(oper_type))::INT AS group_level,
       trans_day, city, oper_type, count(*) AS operations, count(DISTINCT card_num) AS cards,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(21, 2) AS turnover
FROM facts_with_city
GROUP BY ROLLUP (trans_day, city, oper_type)
HAVING count(*) > 0
