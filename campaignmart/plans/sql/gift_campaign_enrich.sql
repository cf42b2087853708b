WITH paired AS (
    SELECT gift_bronze_sk, sourcecode_bronze_sk, client, source_code,
           coalesce(p.campaign_code, g.campaign_code) AS campaign_code,
           regexp_replace(coalesce(g.list_code, p.list_code), '\.0$', '') AS list_code, g.campaign_name,
           package_name, quantity AS raw_quantity, gift_amount
    FROM newest g FULL JOIN first_drops p USING (client, source_code)
)
SELECT paired.* REPLACE (coalesce(campaign_name, smallest) AS campaign_name)
FROM paired LEFT JOIN (
    SELECT client, campaign_code, min(campaign_name) AS smallest FROM sourcecode_bronze GROUP BY ALL
) USING (client, campaign_code)
