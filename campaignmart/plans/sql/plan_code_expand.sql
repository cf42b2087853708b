WITH listed AS (
    FROM (
        SELECT * REPLACE ((sum(quantity) OVER (PARTITION BY client, source_code))::BIGINT AS quantity)
        FROM sourcecode_bronze
        QUALIFY row_number() OVER (PARTITION BY client, source_code ORDER BY sourcecode_bronze_sk) = 1
    ) WHERE campaign_code NOT IN ('', ' ') AND package_code NOT IN ('', ' ')
),
expanded AS (
    SELECT client, 'listed' AS origin, source_code AS code, campaign_code, package_code, rfm_code, campaign_name,
           mail_date, quantity
    FROM listed
    UNION ALL
    SELECT client, 'any_segment', campaign_code || package_code || 'XXX', campaign_code, package_code, 'XXX',
           campaign_name, mail_date, NULL
    FROM listed
    QUALIFY row_number() OVER (PARTITION BY client, campaign_code, package_code ORDER BY sourcecode_bronze_sk) = 1
    UNION ALL
    SELECT client, 'landing', campaign_code || 'LANDXXX', campaign_code, 'LAND', 'XXX', campaign_name, mail_date, NULL
    FROM listed QUALIFY row_number() OVER (PARTITION BY client, campaign_code ORDER BY sourcecode_bronze_sk) = 1
)
SELECT client, origin, upper(regexp_replace(code, '\.0+$', '')) AS source_code,
       if(campaign_code LIKE '%A', code[:11] || '___' || code[12:], code || '___') AS masked_code, campaign_code,
       if(source_code[8:11] = 'LAND', 'LAND', package_code) AS package_code,
       rfm_code, campaign_name, mail_date, quantity
FROM expanded
