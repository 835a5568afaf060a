-- uses: valid_times
-- Transaction lines as delivered, with their typed date and amount and any reason to reject them.
SELECT *,
       CASE WHEN trim(trans_date, ' ') <> '' AND typed_date IS NULL THEN 'bad_date'
            WHEN trim(amt, ' ') <> '' AND NOT well_formed THEN 'bad_amount'
            WHEN well_formed AND typed_amt IS NULL THEN 'amount_overflow' END AS reason
FROM (
    SELECT l.*,
           v.parsed AS typed_date,
           regexp_full_match(trim(amt, ' '), '[+-]?[0-9]+([,.][0-9]+)?') AS well_formed,
           CASE WHEN well_formed THEN try_cast(replace(trim(amt, ' '), ',', '.') AS DECIMAL(30, 2)) END AS wide_amt,
           CASE WHEN abs(wide_amt) < 1000000000 THEN try_cast(wide_amt AS DECIMAL(11, 2)) END AS typed_amt
    FROM raw_transactions l LEFT JOIN valid_times v ON v.written = l.trans_date
)
