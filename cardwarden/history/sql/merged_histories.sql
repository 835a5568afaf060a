-- uses: source_rows, history_rows, detect_deleted_keys
-- The histories after the source tables were applied at 2024-03-03 03:00:00.
WITH changed AS (
    SELECT s.*, change_dt AS effective_from, 'N' AS deleted_flg
    FROM source_rows s
    WHERE change_dt > mark AND NOT EXISTS (
        FROM history_rows h
        WHERE h.tablename = s.tablename AND h.entity_key = s.entity_key AND h.effective_from = s.change_dt)
), added AS (
    SELECT * FROM changed
    UNION ALL BY NAME
    SELECT s.*, TIMESTAMP '2024-03-03 03:00:00' AS effective_from, 'N' AS deleted_flg
    FROM source_rows s JOIN detect_deleted_keys USING (tablename, entity_key)
    ANTI JOIN changed USING (tablename, entity_key)
    WHERE status = 'returned'
    UNION ALL BY NAME
    SELECT h.* EXCLUDE (effective_from, effective_to, deleted_flg),
           TIMESTAMP '2024-03-03 03:00:00' AS effective_from, 'Y' AS deleted_flg
    FROM history_rows h JOIN detect_deleted_keys USING (tablename, entity_key)
    WHERE status = 'vanished' AND is_open AND h.deleted_flg = 'N'
)
SELECT *, TIMESTAMP '2999-12-31' AS effective_to FROM added
UNION ALL BY NAME
SELECT h.* REPLACE (
    CASE WHEN is_open AND new_start IS NOT NULL THEN new_start - INTERVAL 1 SECOND ELSE effective_to END AS effective_to)
FROM history_rows h
LEFT JOIN (SELECT DISTINCT tablename, entity_key, effective_from AS new_start FROM added) USING (tablename, entity_key)
