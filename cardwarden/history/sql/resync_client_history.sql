-- uses: merge_client_history
WITH missed AS (
    SELECT DISTINCT s.* EXCLUDE (create_dt, update_dt)
    FROM bank_clients s
    LEFT JOIN merge_client_history h
        ON h.client_id = s.client_id AND deleted_flg = 'N' AND effective_to = TIMESTAMP '2999-12-31'
    WHERE (s.client_id, s.last_name, s.first_name, s.patronymic, s.date_of_birth, s.passport_num,
           s.passport_valid_to, s.phone)
          IS DISTINCT FROM
          (h.client_id, h.last_name, h.first_name, h.patronymic, h.date_of_birth, h.passport_num,
           h.passport_valid_to, h.phone)
)
SELECT * REPLACE (
    CASE WHEN effective_to = TIMESTAMP '2999-12-31' AND client_id IN (SELECT client_id FROM missed)
         THEN TIMESTAMP '2024-03-03 02:59:59' ELSE effective_to END AS effective_to
)
FROM merge_client_history
UNION ALL
SELECT *, TIMESTAMP '2024-03-03 03:00:00', TIMESTAMP '2999-12-31', 'N' FROM missed
