-- uses: file_days
WITH dated AS (
    SELECT * FROM raw_terminals JOIN file_days USING (file_name) WHERE file_day IS NOT NULL
), days AS (
    SELECT file_day, lag(file_day) OVER by_day AS day_before, lead(file_day) OVER by_day AS day_after
    FROM (SELECT DISTINCT file_day FROM dated)
    WINDOW by_day AS (ORDER BY file_day)
), listed AS (
    SELECT * FROM dated JOIN days USING (file_day)
    WHERE terminal_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_day, terminal_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT coalesce(n.file_day, o.day_after) AS file_day,
       coalesce(n.terminal_id, o.terminal_id) AS terminal_id,
       CASE WHEN o.terminal_id IS NULL THEN 'added' WHEN n.terminal_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       o.terminal_type AS old_type, o.terminal_city AS old_city, o.terminal_address AS old_address,
       n.terminal_type AS new_type, n.terminal_city AS new_city, n.terminal_address AS new_address
FROM (SELECT * FROM listed WHERE day_after IS NOT NULL) o
FULL JOIN (SELECT * FROM listed WHERE day_before IS NOT NULL) n
    ON n.terminal_id = o.terminal_id AND n.file_day = o.day_after
WHERE (o.terminal_id, o.terminal_type, o.terminal_city, o.terminal_address)
      IS DISTINCT FROM (n.terminal_id, n.terminal_type, n.terminal_city, n.terminal_address)
