-- uses: judged_lines
SELECT file_name, line_no, trans_id, trans_date, amt, reason
FROM judged_lines
WHERE reason IS NOT NULL
