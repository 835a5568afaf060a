-- uses: source_rows, history_rows
SELECT DISTINCT tablename, entity_key,
       CASE WHEN h.entity_key IS NULL THEN 'missing_in_history'
            WHEN s.entity_key IS NULL THEN 'missing_in_source' ELSE 'differs' END AS status,
       coalesce(change_dt > mark, false) AS after_mark
FROM source_rows s
FULL JOIN (
    SELECT * FROM history_rows WHERE is_open AND deleted_flg = 'N' AND tablename <> 'dim_terminals_hist'
) h USING (tablename, entity_key)
WHERE (s.entity_key, s.last_name, s.first_name, s.patronymic, s.date_of_birth, s.passport_num,
       s.passport_valid_to, s.phone, s.valid_to, s.client, s.account_num)
      IS DISTINCT FROM
      (h.entity_key, h.last_name, h.first_name, h.patronymic, h.date_of_birth, h.passport_num,
       h.passport_valid_to, h.phone, h.valid_to, h.client, h.account_num)
