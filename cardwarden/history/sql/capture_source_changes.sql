-- uses: source_rows
SELECT tablename, entity_key, change_dt, coalesce(create_dt > mark, false) AS is_new
FROM source_rows
WHERE change_dt > mark
