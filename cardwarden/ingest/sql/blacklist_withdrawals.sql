-- uses: stream_blacklist, file_days
SELECT b.*,
       (SELECT count(DISTINCT client_id) FROM dim_clients_hist c
        WHERE c.passport_num = b.passport_num
          AND deleted_flg = 'N' AND effective_to = TIMESTAMP '2999-12-31') AS holders
FROM stream_blacklist b
WHERE last_day < (SELECT max(file_day) FROM raw_blacklist JOIN file_days USING (file_name))
