-- uses: amount_guessing
WITH terminals AS (
    SELECT terminal, count(DISTINCT card_num) AS cards,
           count(DISTINCT card_num) FILTER (trans_date < stolen_by) AS victims
    FROM fact_transactions
    LEFT JOIN (SELECT card_num, min(first_dt) AS stolen_by FROM amount_guessing GROUP BY card_num)
        USING (card_num)
    WHERE card_num IS NOT NULL AND terminal IS NOT NULL AND trans_date IS NOT NULL
    GROUP BY terminal
), rated AS (
    SELECT *, cards * (SELECT sum(victims) / sum(cards) FROM terminals) AS expected FROM terminals
)
SELECT *, if(expected = 0, 0, (victims - expected) / sqrt(expected)) AS score
FROM rated
