-- uses: source_rows
WITH applied AS (
    SELECT entity_key AS account_num, valid_to, client, change_dt
    FROM source_rows s
    WHERE tablename = 'dim_accounts_hist' AND change_dt > mark AND NOT EXISTS (
        FROM dim_accounts_hist h WHERE h.account_num = s.entity_key AND h.effective_from = s.change_dt)
)
SELECT h.account_num, h.valid_to, h.client, h.effective_from,
       CASE WHEN h.effective_to = TIMESTAMP '2999-12-31' AND h.effective_from < a.change_dt
            THEN a.change_dt::DATE::TIMESTAMP - INTERVAL 1 SECOND ELSE h.effective_to END AS effective_to,
       h.deleted_flg
FROM dim_accounts_hist h LEFT JOIN applied a USING (account_num)
UNION ALL
SELECT *, TIMESTAMP '2999-12-31', 'N' FROM applied
