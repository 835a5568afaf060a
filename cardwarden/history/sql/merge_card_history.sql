-- uses: merged_histories
SELECT entity_key AS card_num, account_num, effective_from, effective_to, deleted_flg
FROM merged_histories
WHERE tablename = 'dim_cards_hist'
