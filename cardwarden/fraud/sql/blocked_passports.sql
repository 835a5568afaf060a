-- uses: blacklist_entries
SELECT passport_num AS passport, min(entry_dt) AS blocked_at FROM blacklist_entries GROUP BY passport_num
