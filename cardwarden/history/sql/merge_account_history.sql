-- uses: merged_histories
SELECT entity_key AS account_num, valid_to, client, effective_from, effective_to, deleted_flg
FROM merged_histories
WHERE tablename = 'dim_accounts_hist'
