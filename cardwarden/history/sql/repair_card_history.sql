WITH started AS (
    SELECT card_num, account_num, deleted_flg,
           CASE WHEN effective_from IS NULL THEN coalesce(create_dt, TIMESTAMP '1900-01-01')
                WHEN effective_from > TIMESTAMP '2999-12-31'
                THEN max(effective_to) FILTER (effective_to < TIMESTAMP '2999-12-31') OVER (PARTITION BY card_num)
                     + INTERVAL 1 SECOND
                ELSE effective_from END AS new_start
    FROM dim_cards_hist LEFT JOIN bank_cards USING (card_num)
), kept AS (
    SELECT * FROM started
    WHERE new_start IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY card_num, new_start ORDER BY deleted_flg DESC, account_num DESC NULLS LAST) = 1
)
SELECT card_num, account_num, new_start AS effective_from,
       coalesce(lead(new_start) OVER (PARTITION BY card_num ORDER BY new_start) - INTERVAL 1 SECOND,
                TIMESTAMP '2999-12-31') AS effective_to,
       deleted_flg
FROM kept
