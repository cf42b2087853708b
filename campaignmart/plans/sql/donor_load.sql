WITH placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY client, donor_id
               ORDER BY gift_date, gift_amount DESC, gift_id NULLS FIRST, gift_bronze_sk) = 1 AS is_first,
           row_number() OVER (PARTITION BY client, donor_id
               ORDER BY gift_date DESC, gift_amount DESC, gift_id DESC NULLS LAST, gift_bronze_sk DESC) = 1 AS is_last
    FROM usable
)
SELECT client, donor_id, min(gift_date) AS first_gift_date, max(gift_amount) FILTER (is_first) AS join_gift_amount,
       max(source_code) FILTER (is_first) AS join_source_code, year(min(gift_date)) AS join_cy,
       min(fy)::BIGINT AS join_fy, max(gift_date)::DATE AS last_gift_date,
       max(state) FILTER (is_last) AS state_last_gift, max(zip_code) FILTER (is_last) AS zip_code_last_gift,
       count(*) AS gifts, min(gift_amount) AS min_gift_amount, max(gift_amount) AS max_gift_amount,
       sum(gift_amount)::DOUBLE / count(*) AS donor_average_gift,
       min(gift_date::DATE) FILTER (gift_amount >= 10000) AS min_major_gift_date,
       max(gift_date::DATE) FILTER (gift_amount >= 10000) AS max_major_gift_date, 10000 AS major_gift_definition,
       (last_gift_date - first_gift_date::DATE + 1) / 365 AS lifespan, if(lifespan >= 2, '1', '0') AS core_donor
FROM placed GROUP BY client, donor_id
