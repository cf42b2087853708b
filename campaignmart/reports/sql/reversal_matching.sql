SELECT r.gift_bronze_sk, r.client, r.donor_id, r.gift_amount, o.gift_bronze_sk AS original_sk,
       o.source_code AS original_source_code, (r.gift_date::DATE - o.gift_date::DATE)::INT AS days_after
FROM (FROM usable WHERE gift_amount < 0) r LEFT JOIN usable o
  ON o.client = r.client AND o.donor_id = r.donor_id AND o.gift_amount = -r.gift_amount
 AND o.gift_date::DATE <= r.gift_date::DATE
QUALIFY row_number() OVER (PARTITION BY r.gift_bronze_sk ORDER BY o.gift_date DESC, o.gift_bronze_sk DESC) = 1
