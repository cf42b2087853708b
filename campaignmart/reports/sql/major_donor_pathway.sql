WITH placed AS (
    SELECT client, donor_id, first_value(source_code) OVER history AS join_source_code, gift_date AS first_major_date,
           gift_amount AS first_major_amount,
           (gift_date::DATE - first_value(gift_date::DATE) OVER history)::INT AS days_to_major,
           row_number() OVER history - 1 AS gifts_before,
           (sum(gift_amount) OVER history - gift_amount)::DECIMAL(28,2) AS total_before,
           max(gift_amount) FILTER (gift_amount < 10000) OVER history AS largest_before,
           count(*) FILTER (gift_amount >= 10000) OVER (PARTITION BY client, donor_id) AS major_gifts
    FROM positive WINDOW history AS (PARTITION BY client, donor_id ORDER BY gift_date, gift_amount DESC, gift_bronze_sk)
)
SELECT * FROM placed WHERE first_major_amount >= 10000
QUALIFY gifts_before = min(gifts_before) OVER (PARTITION BY client, donor_id)
