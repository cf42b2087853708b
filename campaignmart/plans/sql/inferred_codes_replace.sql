SELECT client, source_code, 'load_source_codes' AS source, NULL::BIGINT AS gifts FROM first_drops
UNION ALL
SELECT client, source_code, 'inferred from trx', count(*)
FROM newest ANTI JOIN first_drops USING (client, source_code) WHERE source_code IS NOT NULL GROUP BY ALL
