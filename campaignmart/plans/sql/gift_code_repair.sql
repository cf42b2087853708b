WITH repairing AS (SELECT client FROM client_config WHERE repair_codes),
padded AS (
    SELECT *, replace(source_code, 'nan', '') AS rest, if(length(rest) < 14, rpad(rest, 14, 'X'), rest) AS code
    FROM newest SEMI JOIN repairing USING (client)
)
SELECT gift_bronze_sk, client, regexp_replace(code, '\.0+$', '') AS source_code,
       if(campaign_code LIKE '%A', code[:11] || '___' || code[12:], code || '___') AS masked_code,
       regexp_replace(list_code, '\.0+$', '') AS list_code, if(code[8:11] = 'LAND', 'LAND', package_id) AS package_id
FROM padded
UNION ALL
SELECT gift_bronze_sk, client, source_code, NULL, list_code, package_id FROM newest ANTI JOIN repairing USING (client)
