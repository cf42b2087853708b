WITH firsts AS (
    SELECT *, lead(gift_date::DATE) OVER history - gift_date::DATE AS gap
    FROM positive WINDOW history AS (PARTITION BY client, donor_id ORDER BY gift_date, gift_amount DESC, gift_bronze_sk)
    QUALIFY row_number() OVER history = 1
)
SELECT client, year(gift_date)::INT AS join_cy, gift_channel AS join_channel, count(*) AS donors,
       count(gap) AS converted, count(*) FILTER (gap <= 90) AS within_90, count(*) FILTER (gap <= 365) AS within_365,
       median(gap) AS median_days
FROM firsts GROUP BY ALL
