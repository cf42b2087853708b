WITH costs AS (
    SELECT client, campaign_code, start_date,
           sum(quantity * (coalesce(package_cpp, 0) + coalesce(list_cpp, 0)))::DECIMAL(38,4) AS cost
    FROM sourcecode_bronze JOIN campaign_starts USING (client, campaign_code) GROUP BY ALL HAVING cost > 0
),
returns AS (
    SELECT client, campaign_code, gift_amount, gift_date::DATE - start_date AS days,
           sum(gift_amount) OVER (PARTITION BY client, campaign_code ORDER BY gift_date::DATE) AS so_far
    FROM usable JOIN campaign_starts USING (client, campaign_code) WHERE gift_date >= start_date
)
SELECT client, campaign_code, start_date, cost, coalesce(sum(gift_amount), 0)::DECIMAL(28,2) AS revenue,
       (min(days) FILTER (so_far >= cost))::INT AS payback_days
FROM costs LEFT JOIN returns USING (client, campaign_code) GROUP BY client, campaign_code, start_date, cost
