SELECT *, dense_rank() OVER (PARTITION BY client ORDER BY source_code NULLS FIRST) - 1 AS source_code_key
FROM (SELECT sourcecode_bronze_sk, client, coalesce(source_code, source_code_alt) AS source_code FROM sourcecode_bronze)
