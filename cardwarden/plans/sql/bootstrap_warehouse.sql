-- uses: source_rows
SELECT tablename, entity_key, coalesce(client, account_num) AS parent_key, create_dt AS effective_from,
       TIMESTAMP '2999-12-31' AS effective_to, 'N' AS deleted_flg,
       greatest(max(change_dt) OVER (PARTITION BY tablename), TIMESTAMP '1900-01-01') AS last_update
FROM source_rows
