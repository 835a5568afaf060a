-- uses: blacklist_entries
SELECT passport_num, min(entry_dt) AS entry_dt, file_day
FROM blacklist_entries
WHERE file_day IS NOT NULL
GROUP BY passport_num, file_day
QUALIFY file_day = min(file_day) OVER (PARTITION BY passport_num)
