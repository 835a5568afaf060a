-- uses: linked_facts, table_marks
SELECT trans_id, account_num, valid_to, event_dt, passport, fio, phone, '2' AS event_type, report_dt
FROM linked_facts
WHERE valid_to < report_dt AND report_dt = (SELECT report_day FROM table_marks)
