WITH mailed AS (
    SELECT client, campaign_code, coalesce(sum(quantity), 0)::BIGINT AS quantity,
           coalesce(sum(quantity * (coalesce(package_cpp, 0) + coalesce(list_cpp, 0))), 0)::DECIMAL(38,4) AS cost
    FROM sourcecode_bronze WHERE campaign_code IS NOT NULL GROUP BY ALL
),
answers AS (
    SELECT client, p.campaign_code, donor_id, gift_amount FROM usable JOIN first_drops p USING (client, source_code)
)
SELECT client, campaign_code, quantity, cost, count(donor_id) AS gifts, count(DISTINCT donor_id) AS donors,
       coalesce(sum(gift_amount), 0)::DECIMAL(28,2) AS revenue, (revenue - cost)::DECIMAL(38,4) AS net_revenue,
       gifts / nullif(quantity, 0) AS response_rate, revenue::DOUBLE / nullif(gifts, 0) AS average_gift,
       cost::DOUBLE / nullif(revenue, 0)::DOUBLE AS cost_per_dollar
FROM mailed LEFT JOIN answers USING (client, campaign_code)
GROUP BY client, campaign_code, quantity, cost
