WITH gifts AS (
    SELECT *, replace(source_code, 'nan', '') AS rest,
           regexp_replace(if(length(rest) < 14, rpad(rest, 14, 'X'), rest), '\.0+$', '') AS repaired
    FROM usable
),
judged AS (
    SELECT client, gift_amount, CASE
        WHEN coalesce(source_code, 'NONE') = 'NONE' THEN 'uncoded'
        WHEN source_code IN (SELECT p.source_code FROM sourcecode_bronze p WHERE p.client = g.client) THEN 'exact'
        WHEN repaired IN (SELECT upper(p.source_code)
                          FROM sourcecode_bronze p WHERE p.client = g.client) THEN 'repaired'
        WHEN repaired IN (SELECT p.campaign_code || unnest([p.package_code, 'LAND']) || 'XXX'
                          FROM sourcecode_bronze p WHERE p.client = g.client) THEN 'catch_all'
        ELSE 'unlisted' END AS coverage
    FROM gifts g
)
SELECT client, coverage, count(*) AS gifts, sum(gift_amount)::DECIMAL(28,2) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY client) AS gift_share
FROM judged GROUP BY client, coverage
