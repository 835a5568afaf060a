-- uses: distinct_facts, table_marks
-- Amounts are counted in hundredths, whose medians are exact as doubles.
WITH usable AS (
    SELECT *, (amt * 100)::BIGINT AS hundredths
    FROM distinct_facts
    WHERE card_num IS NOT NULL AND trans_date IS NOT NULL AND amt IS NOT NULL
), past AS (
    SELECT card_num, hundredths, median(hundredths) OVER (PARTITION BY card_num) AS usual
    FROM usable
    WHERE trans_date < (SELECT report_day FROM table_marks)
), profiles AS (
    SELECT card_num, usual, median(abs(hundredths - usual)) AS deviation
    FROM past
    GROUP BY ALL
    HAVING count(*) >= 10 AND deviation > 0
)
SELECT trans_id, trans_date, card_num, amt, usual / 100 AS usual_amt, deviation / 100 AS spread,
       (hundredths - usual) / deviation AS score
FROM usable JOIN profiles USING (card_num)
WHERE trans_date::DATE = (SELECT report_day FROM table_marks) AND score > 10
