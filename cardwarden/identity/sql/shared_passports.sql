WITH held AS (
    SELECT * FROM dim_clients_hist
    WHERE deleted_flg = 'N' AND passport_num IS NOT NULL AND effective_from <= effective_to
), at_starts AS (
    SELECT s.passport_num, s.effective_from, count(DISTINCT h.client_id) AS holders
    FROM held s JOIN held h
        ON h.passport_num = s.passport_num AND s.effective_from BETWEEN h.effective_from AND h.effective_to
    GROUP BY ALL
)
SELECT passport_num, min(effective_from) AS first_shared, max(holders) AS max_holders,
       (SELECT count(DISTINCT client_id) FROM held h WHERE h.passport_num = s.passport_num) AS holders_ever
FROM at_starts s
WHERE holders > 1
GROUP BY passport_num
