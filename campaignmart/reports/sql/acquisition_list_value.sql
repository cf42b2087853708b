WITH aged AS (
    SELECT client, gift_amount, row_number() OVER history AS place,
           regexp_replace(first_value(list_code) OVER history, '\.0+$', '') AS list_code,
           year(first_value(gift_date) OVER history)::INT AS join_cy,
           gift_date::DATE - first_value(gift_date::DATE) OVER history AS days
    FROM positive WINDOW history AS (PARTITION BY client, donor_id ORDER BY gift_date, gift_amount DESC, gift_bronze_sk)
)
SELECT client, list_code, join_cy, count(*) FILTER (place = 1) AS donors,
       (sum(gift_amount) FILTER (place = 1))::DECIMAL(28,2) AS first_revenue,
       count(*) FILTER (place = 2 AND days <= 365) AS repeat_donors,
       (sum(gift_amount) FILTER (days <= 365))::DECIMAL(28,2) AS revenue_365,
       (sum(gift_amount) FILTER (days <= 730))::DECIMAL(28,2) AS revenue_730
FROM aged GROUP BY ALL
