WITH weeks AS (
    SELECT client, campaign_code, ((gift_date::DATE - start_date) // 7 + 1)::INT AS week_number, count(*) AS gifts,
           sum(gift_amount)::DECIMAL(28,2) AS revenue
    FROM positive JOIN campaign_starts USING (client, campaign_code) WHERE gift_date >= start_date GROUP BY ALL
)
SELECT *, (sum(revenue) OVER (campaign ORDER BY week_number))::DECIMAL(28,2) AS cumulative_revenue,
       cumulative_revenue::DOUBLE / (sum(revenue) OVER campaign)::DOUBLE AS cumulative_share
FROM weeks WINDOW campaign AS (PARTITION BY client, campaign_code)
