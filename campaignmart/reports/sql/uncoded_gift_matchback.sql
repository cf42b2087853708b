SELECT u.gift_bronze_sk, u.client, u.donor_id, c.gift_bronze_sk AS matched_sk, c.source_code AS matched_source_code,
       (u.gift_date::DATE - c.gift_date::DATE)::INT AS days_since
FROM (FROM positive WHERE coalesce(source_code, 'NONE') = 'NONE') u
LEFT JOIN (FROM positive WHERE source_code <> 'NONE') c
  ON c.client = u.client AND c.donor_id = u.donor_id AND c.gift_date <= u.gift_date
 AND c.gift_date::DATE >= u.gift_date::DATE - 90
QUALIFY row_number() OVER (PARTITION BY u.gift_bronze_sk ORDER BY c.gift_date DESC, c.gift_bronze_sk DESC) = 1
