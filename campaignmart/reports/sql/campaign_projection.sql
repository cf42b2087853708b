WITH returns AS (
    SELECT client, campaign_code, start_date,
           sum(if(gift_date::DATE - start_date BETWEEN 0 AND 27, gift_amount, 0))::DECIMAL(28,2) AS early_revenue,
           sum(if(gift_date >= start_date, gift_amount, 0))::DECIMAL(28,2) AS final_revenue
    FROM campaign_starts LEFT JOIN positive USING (client, campaign_code) GROUP BY ALL
)
SELECT *, early_revenue::DOUBLE / expected_share AS projected_revenue
FROM returns LEFT JOIN (
    SELECT client, campaign_code, last(expected_share ORDER BY week_number, expected_share) AS expected_share
    FROM response_curve_bronze WHERE week_number <= 4 AND expected_share > 0 AND expected_share <= 1 GROUP BY ALL
) USING (client, campaign_code)
