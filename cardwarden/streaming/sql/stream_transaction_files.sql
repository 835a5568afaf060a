-- uses: load_transactions, file_days
SELECT file_name, line_no, file_day, trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal
FROM load_transactions JOIN file_days USING (file_name)
