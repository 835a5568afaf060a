-- uses: history_rows
WITH placed AS (
    SELECT *, max(effective_to) OVER (
        PARTITION BY tablename, entity_key ORDER BY effective_from, effective_to
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS end_before
    FROM (SELECT DISTINCT * FROM history_rows WHERE effective_from <= effective_to)
), open_rows AS (
    SELECT tablename, entity_key, count(*) FILTER (is_open) AS open_count FROM history_rows GROUP BY ALL
)
SELECT tablename, entity_key, 'null_start' AS defect FROM history_rows WHERE effective_from IS NULL
UNION SELECT tablename, entity_key, 'inverted' FROM history_rows WHERE effective_from > effective_to
UNION SELECT tablename, entity_key, 'repeated' FROM (FROM history_rows EXCEPT ALL SELECT DISTINCT * FROM history_rows)
UNION SELECT tablename, entity_key, 'several_open' FROM open_rows WHERE open_count > 1
UNION SELECT tablename, entity_key, 'none_open' FROM open_rows WHERE open_count = 0
UNION SELECT tablename, entity_key, 'overlap' FROM placed WHERE effective_from <= end_before
UNION SELECT tablename, entity_key, 'gap' FROM placed WHERE effective_from > end_before + INTERVAL 1 SECOND
