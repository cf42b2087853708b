SELECT client, source_code, count(*) AS versions, min(update_ts) AS first_seen, max(update_ts) AS last_seen
FROM (SELECT DISTINCT * FROM gift_bronze WHERE source_code NOT IN ('', 'nan', 'None', 'NONE'))
ANTI JOIN (SELECT client, coalesce(source_code, source_code_alt) AS source_code FROM sourcecode_bronze)
    USING (client, source_code)
GROUP BY ALL
