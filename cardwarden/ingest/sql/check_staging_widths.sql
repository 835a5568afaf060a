WITH delivered AS (
    SELECT 'raw_transactions' AS tablename, *
    FROM (UNPIVOT raw_transactions ON COLUMNS(* EXCLUDE (file_name, line_no)) INTO NAME column_name VALUE content)
    UNION ALL SELECT 'raw_terminals', *
    FROM (UNPIVOT raw_terminals ON COLUMNS(* EXCLUDE (file_name, line_no)) INTO NAME column_name VALUE content)
    UNION ALL SELECT 'raw_blacklist', *
    FROM (UNPIVOT raw_blacklist ON COLUMNS(* EXCLUDE (file_name, line_no)) INTO NAME column_name VALUE content)
), widths(column_name, max_length) AS (
    VALUES ('trans_id', 15), ('trans_date', 20), ('amt', 20), ('card_num', 20), ('oper_type', 10),
           ('oper_result', 10), ('terminal', 10), ('terminal_id', 10), ('terminal_type', 5),
           ('terminal_city', 50), ('terminal_address', 100), ('entry_dt', 20), ('passport_num', 15)
)
SELECT tablename, file_name, line_no, column_name, length(content)::INT AS value_length, max_length
FROM delivered JOIN widths USING (column_name)
WHERE length(content) > max_length
