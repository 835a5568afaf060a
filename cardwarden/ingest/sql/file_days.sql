-- Every delivered file with the day in its name, null if it has none.
SELECT file_name,
       CASE WHEN NOT ends_with(digits, '0000') THEN try_strptime(digits, '%d%m%Y')::DATE END AS file_day
FROM (
    SELECT file_name, regexp_extract(file_name, '[0-9]{8}') AS digits
    FROM (SELECT file_name FROM raw_transactions
          UNION SELECT file_name FROM raw_terminals
          UNION SELECT file_name FROM raw_blacklist)
)
