-- uses: linked_facts
-- Linked facts of known passports, with the city of each terminal version in force.
SELECT l.*, t.terminal_city AS city
FROM linked_facts l
LEFT JOIN dim_terminals_hist t
    ON t.terminal_id = l.terminal AND t.deleted_flg = 'N' AND l.trans_date BETWEEN t.effective_from AND t.effective_to
WHERE l.passport IS NOT NULL
