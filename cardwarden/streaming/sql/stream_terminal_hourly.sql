-- uses: distinct_facts
SELECT terminal, date_trunc('hour', trans_date) AS hour_start, count(*) AS operations,
       count(*) FILTER (oper_result = 'REJECT') AS rejects, coalesce(sum(amt), 0)::DECIMAL(21, 2) AS amount
FROM distinct_facts
WHERE terminal IS NOT NULL AND trans_date IS NOT NULL
GROUP BY ALL
