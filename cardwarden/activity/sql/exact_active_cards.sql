-- uses: facts_with_city
-- The true counts that the active-card estimates aim at.
SELECT DISTINCT city, trans_day,
       count(DISTINCT card_num) OVER (PARTITION BY city, trans_day) AS cards_day,
       count(DISTINCT card_num) OVER (
           PARTITION BY city ORDER BY trans_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS cards_week
FROM facts_with_city
WHERE card_num IS NOT NULL
