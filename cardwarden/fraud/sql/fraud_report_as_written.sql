-- uses: facts_with_all_versions, blacklist_entries, table_marks
WITH changes AS (
    SELECT f.*
    FROM facts_with_all_versions f LEFT JOIN dim_terminals_hist t ON t.terminal_id = f.terminal
    WHERE passport IS NOT NULL AND event_dt IS NOT NULL
    QUALIFY terminal_city <> lead(terminal_city) OVER (
        PARTITION BY passport ORDER BY event_dt, trans_id, terminal_city, fio, phone)
), flagged AS (
    SELECT *, '1' AS event_type FROM facts_with_all_versions
    WHERE passport IN (SELECT passport_num FROM blacklist_entries) OR passport_valid_to < report_dt
    UNION ALL SELECT *, '2' FROM facts_with_all_versions WHERE valid_to < report_dt
    UNION ALL SELECT *, '3' FROM changes QUALIFY rank() OVER (PARTITION BY passport ORDER BY event_dt) = 2
)
SELECT event_dt, passport, fio, phone, event_type, report_dt
FROM flagged
WHERE report_dt = (SELECT report_day FROM table_marks)
