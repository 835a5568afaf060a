-- uses: load_blacklist, blacklist_entries
SELECT passport_num, entry_dt, file_day AS first_day,
       (SELECT max(file_day) FROM blacklist_entries e WHERE e.passport_num = b.passport_num) AS last_day
FROM load_blacklist b
