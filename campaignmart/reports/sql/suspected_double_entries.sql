SELECT gift_bronze_sk, client, donor_id, gift_amount, lag(gift_bronze_sk) OVER alike AS previous_sk,
       (gift_date::DATE - lag(gift_date::DATE) OVER alike)::INT AS days_apart,
       coalesce(gift_id = lag(gift_id) OVER alike, false) AS same_gift_id
FROM positive WINDOW alike AS (PARTITION BY client, donor_id, gift_amount ORDER BY gift_date, gift_bronze_sk)
QUALIFY days_apart <= 3
