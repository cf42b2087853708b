WITH mailed AS (
    SELECT client, campaign_code, package_code, sum(quantity)::BIGINT AS quantity
    FROM sourcecode_bronze WHERE campaign_code IS NOT NULL AND package_code IS NOT NULL
    GROUP BY ALL HAVING sum(quantity) > 0
),
packages AS (
    SELECT client, campaign_code, package_code, quantity, count(DISTINCT donor_id) AS responders,
           responders / quantity AS response_rate
    FROM mailed LEFT JOIN (
        SELECT client, p.campaign_code, package_code, donor_id
        FROM positive JOIN first_drops p USING (client, source_code)
    ) USING (client, campaign_code, package_code)
    GROUP BY client, campaign_code, package_code, quantity
),
controls AS (
    FROM packages
    QUALIFY row_number() OVER (PARTITION BY client, campaign_code ORDER BY quantity DESC, package_code) = 1
)
SELECT * EXCLUDE (pooled) FROM (
    SELECT p.*, c.package_code AS control_package, (p.responders + c.responders) / (p.quantity + c.quantity) AS pooled,
           CASE WHEN p.package_code <> c.package_code AND pooled > 0 AND pooled < 1
                THEN (p.response_rate - c.response_rate)
                     / sqrt(pooled * (1 - pooled) * (1 / p.quantity + 1 / c.quantity)) END AS z_score
    FROM packages p JOIN controls c USING (client, campaign_code)
)
