WITH paired AS (
    SELECT client_id, effective_from AS changed_at, details, lag(details) OVER (
        PARTITION BY client_id
        ORDER BY effective_from, effective_to, last_name, first_name, patronymic, date_of_birth,
                 passport_num, passport_valid_to, phone) AS details_before
    FROM (
        SELECT *, [last_name, first_name, patronymic, strftime(date_of_birth, '%Y-%m-%d %H:%M:%S'), passport_num,
                   strftime(passport_valid_to, '%Y-%m-%d %H:%M:%S'), phone] AS details
        FROM dim_clients_hist
        WHERE deleted_flg = 'N' AND effective_from IS NOT NULL
    )
)
SELECT *
FROM (
    SELECT client_id, changed_at,
           unnest(['last_name', 'first_name', 'patronymic', 'date_of_birth', 'passport_num',
                   'passport_valid_to', 'phone']) AS column_name,
           unnest(details_before) AS old_value, unnest(details) AS new_value
    FROM paired
    WHERE details_before IS NOT NULL
)
WHERE old_value IS DISTINCT FROM new_value
