-- uses: source_rows, history_rows, file_days
WITH latest_snapshot AS (
    SELECT terminal_id FROM raw_terminals JOIN file_days USING (file_name)
    QUALIFY file_day = max(file_day) OVER ()
), present AS (
    SELECT tablename, entity_key FROM source_rows
    UNION SELECT 'dim_terminals_hist', terminal_id FROM latest_snapshot
), live AS (
    SELECT tablename, entity_key FROM history_rows WHERE is_open AND deleted_flg = 'N'
), deleted AS (
    SELECT tablename, entity_key FROM history_rows WHERE is_open AND deleted_flg = 'Y'
)
SELECT *
FROM (
    SELECT *, 'vanished' AS status FROM (FROM live EXCEPT FROM present)
    UNION ALL SELECT *, 'returned' FROM ((FROM present INTERSECT FROM deleted) EXCEPT FROM live)
)
WHERE entity_key IS NOT NULL AND (tablename <> 'dim_terminals_hist' OR EXISTS (FROM latest_snapshot))
