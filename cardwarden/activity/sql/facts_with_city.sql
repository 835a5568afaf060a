-- uses: distinct_facts
-- The distinct dated facts, each with the least city among its terminal's versions in force.
SELECT f.*, trans_date::DATE AS trans_day,
       (SELECT min(terminal_city) FROM dim_terminals_hist
        WHERE terminal_id = f.terminal AND deleted_flg = 'N'
          AND f.trans_date BETWEEN effective_from AND effective_to) AS city
FROM distinct_facts f
WHERE trans_date IS NOT NULL
