SELECT gift_bronze_sk::TEXT AS gift_bronze_sk, client,
       try_cast(regexp_extract(donor_id, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS BIGINT) AS donor_id,
       gift_date::DATE AS gift_date, gift_amount::DOUBLE AS gift_amount,
       try_cast(regexp_extract(zip_code, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS zip_code,
       is_recurring::TEXT AS is_recurring, NULL::BIGINT AS join_fy, NULL::DECIMAL(18,2) AS pledge_balance
FROM gift_bronze
