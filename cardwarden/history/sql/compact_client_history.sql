WITH versions AS (
    SELECT DISTINCT effective_from, effective_to,
           struct_pack(client_id, last_name, first_name, patronymic, date_of_birth, passport_num,
                       passport_valid_to, phone, deleted_flg) AS alike
    FROM dim_clients_hist
    WHERE effective_from <= effective_to
), run_starts AS (
    SELECT DISTINCT alike, effective_from FROM versions v
    WHERE NOT EXISTS (
        FROM versions o
        WHERE o.alike IS NOT DISTINCT FROM v.alike
          AND o.effective_from < v.effective_from AND o.effective_to + INTERVAL 1 SECOND >= v.effective_from)
), run_ends AS (
    SELECT DISTINCT alike, effective_to FROM versions v
    WHERE NOT EXISTS (
        FROM versions o
        WHERE o.alike IS NOT DISTINCT FROM v.alike
          AND o.effective_to > v.effective_to AND o.effective_from <= v.effective_to + INTERVAL 1 SECOND)
)
SELECT alike.client_id, alike.last_name, alike.first_name, alike.patronymic, alike.date_of_birth,
       alike.passport_num, alike.passport_valid_to, alike.phone, effective_from,
       (SELECT min(effective_to) FROM run_ends e
        WHERE e.alike IS NOT DISTINCT FROM s.alike AND e.effective_to >= s.effective_from) AS effective_to,
       alike.deleted_flg
FROM run_starts s
