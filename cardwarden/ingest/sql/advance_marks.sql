-- uses: capture_source_changes, file_days, judged_lines, load_blacklist
SELECT tablename, m.last_update AS old_mark, batch_mark, greatest(m.last_update, batch_mark) AS last_update
FROM meta_loading m
LEFT JOIN (
    SELECT tablename, max(change_dt) AS batch_mark FROM capture_source_changes GROUP BY tablename
    UNION ALL SELECT 'dim_terminals_hist', max(file_day)::TIMESTAMP FROM raw_terminals JOIN file_days USING (file_name)
    UNION ALL SELECT 'fact_transactions', max(typed_date)::DATE::TIMESTAMP FROM judged_lines
    UNION ALL SELECT 'fact_passport_blacklist', max(entry_dt) FROM load_blacklist
) USING (tablename)
