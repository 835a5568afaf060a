-- uses: valid_times, file_days
-- The blacklist lines that name a passport, typed.
SELECT trim(passport_num, ' ') AS passport_num, parsed AS entry_dt, file_day
FROM raw_blacklist JOIN file_days USING (file_name) LEFT JOIN valid_times ON written = entry_dt
WHERE trim(passport_num, ' ') <> ''
