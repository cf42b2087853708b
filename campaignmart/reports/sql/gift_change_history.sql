WITH kept AS (
    SELECT *, [donor_id, gift_date::TEXT, gift_amount::TEXT, source_code] AS tracked
    FROM (SELECT DISTINCT * FROM gift_bronze)
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY gift_bronze_sk ORDER BY update_ts NULLS FIRST)
)
SELECT gift_bronze_sk, (row_number() OVER record)::INT AS version_no, donor_id, gift_date, gift_amount, source_code,
       update_ts AS valid_from, lead(update_ts) OVER record AS valid_to, lead(false, 1, true) OVER record AS is_current
FROM kept WINDOW record AS (PARTITION BY gift_bronze_sk ORDER BY update_ts NULLS FIRST)
