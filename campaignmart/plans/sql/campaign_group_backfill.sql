WITH unlisted AS (
    SELECT DISTINCT client, source_code,
           if(campaign_code IN ('', ' ', 'NONE', 'None'), NULL, campaign_code) AS campaign_code
    FROM newest ANTI JOIN sourcecode_bronze USING (client, source_code)
),
usual AS (
    SELECT client, campaign_code, campaign_group FROM sourcecode_bronze
    WHERE campaign_group NOT IN ('', ' ', 'NONE', 'None') GROUP BY client, campaign_code, campaign_group
    QUALIFY row_number() OVER (PARTITION BY client, campaign_code ORDER BY count(*) DESC, campaign_group) = 1
)
SELECT * FROM unlisted LEFT JOIN usual USING (client, campaign_code)
