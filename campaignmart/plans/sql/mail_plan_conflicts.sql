SELECT client, source_code, column_name, count(*) AS drops, count(DISTINCT [cell]) AS variants,
       first(cell ORDER BY sourcecode_bronze_sk) AS used_value
FROM sourcecode_bronze UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    campaign_code, package_code, rfm_code, campaign_name, campaign_group, list_code))
WHERE source_code IS NOT NULL
GROUP BY client, source_code, column_name HAVING variants > 1
