WITH firsts AS (
    SELECT client, gift_date, update_ts::DATE - gift_date::DATE AS days,
           update_ts < max(update_ts) OVER (PARTITION BY gift_bronze_sk) AS was_revised
    FROM gift_bronze WHERE update_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gift_bronze_sk ORDER BY update_ts) = 1
)
SELECT client, year(gift_date)::INT AS gift_cy, count(*) AS records, median(days) AS median_days,
       quantile_disc(days, 0.95)::DOUBLE AS p95_days, max(days)::INT AS max_days,
       count(*) FILTER (was_revised) AS revised
FROM firsts WHERE gift_date::DATE <> DATE '1970-01-01' GROUP BY ALL
