-- The delivered texts that are real times: those that read back exactly as they were written.
SELECT written, parsed
FROM (
    SELECT written, try_strptime(trim(written, ' '), '%Y-%m-%d %H:%M:%S') AS parsed
    FROM (SELECT trans_date AS written FROM raw_transactions UNION SELECT entry_dt FROM raw_blacklist)
)
WHERE year(parsed) BETWEEN 1 AND 9999 AND parsed::VARCHAR = trim(written, ' ')
