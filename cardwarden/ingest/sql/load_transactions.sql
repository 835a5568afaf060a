-- uses: judged_lines
SELECT file_name, line_no,
       nullif(trim(trans_id, ' '), '') AS trans_id,
       typed_date AS trans_date,
       nullif(trim(card_num, ' '), '') AS card_num,
       nullif(trim(oper_type, ' '), '') AS oper_type,
       typed_amt AS amt,
       nullif(trim(oper_result, ' '), '') AS oper_result,
       nullif(trim(terminal, ' '), '') AS terminal
FROM judged_lines
WHERE reason IS NULL
