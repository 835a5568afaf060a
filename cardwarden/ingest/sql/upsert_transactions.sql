-- uses: load_transactions, file_days
SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal
FROM load_transactions JOIN file_days USING (file_name)
WHERE trans_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trans_id ORDER BY file_day DESC NULLS LAST, file_name DESC, line_no DESC) = 1
UNION ALL
SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal
FROM fact_transactions f
WHERE trans_id IS NOT NULL AND NOT EXISTS (FROM load_transactions l WHERE l.trans_id = f.trans_id)
QUALIFY row_number() OVER (
    PARTITION BY trans_id
    ORDER BY trans_date DESC NULLS LAST, card_num DESC NULLS LAST, oper_type DESC NULLS LAST,
             amt DESC NULLS LAST, oper_result DESC NULLS LAST, terminal DESC NULLS LAST) = 1
