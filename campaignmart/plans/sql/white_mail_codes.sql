SELECT g.gift_bronze_sk, client, h.rule_id, coalesce(h.source_code, g.source_code) AS source_code
FROM newest g LEFT JOIN rule_hits h
  ON h.gift_bronze_sk = g.gift_bronze_sk AND h.rule_kind = 'white_mail' AND h.source_code IS NOT NULL
 AND coalesce(g.source_code, '') IN ('', 'nan', 'None', 'NONE')
QUALIFY row_number() OVER (PARTITION BY g.gift_bronze_sk ORDER BY h.rule_id) = 1
