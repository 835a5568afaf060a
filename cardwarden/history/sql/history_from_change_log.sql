WITH changes AS (
    SELECT *
    FROM (
        SELECT account_num, valid_to, client, effective_from, deleted_flg, false AS from_source FROM dim_accounts_hist
        UNION ALL SELECT account, valid_to, client, coalesce(update_dt, create_dt), 'N', true FROM bank_accounts
    )
    WHERE effective_from < TIMESTAMP '2999-12-31'
    QUALIFY row_number() OVER (
        PARTITION BY account_num, effective_from
        ORDER BY from_source DESC, deleted_flg DESC, valid_to DESC NULLS LAST, client DESC NULLS LAST) = 1
)
SELECT account_num, valid_to, client, effective_from,
       coalesce(lead(effective_from) OVER (PARTITION BY account_num ORDER BY effective_from) - INTERVAL 1 SECOND,
                TIMESTAMP '2999-12-31') AS effective_to,
       deleted_flg
FROM changes
