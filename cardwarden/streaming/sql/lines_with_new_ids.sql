-- The lines that may stand for a new transaction id. The stream keeps one per id.
SELECT trim(trans_id, ' ') AS trans_id, file_name, line_no
FROM raw_transactions l
WHERE trim(l.trans_id, ' ') <> ''
  AND NOT EXISTS (FROM fact_transactions f WHERE f.trans_id = trim(l.trans_id, ' '))
