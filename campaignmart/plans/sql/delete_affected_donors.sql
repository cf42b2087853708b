SELECT client, donor_id, count(d.gift_bronze_sk) AS deleted_gifts,
       (sum(gift_amount) FILTER (d.gift_bronze_sk IS NOT NULL))::DECIMAL(28,2) AS deleted_amount,
       count(*) - deleted_gifts AS remaining_gifts, remaining_gifts = 0 AS orphaned
FROM usable g LEFT JOIN pending_deletes d ON d.gift_bronze_sk = g.gift_bronze_sk
GROUP BY client, donor_id HAVING deleted_gifts > 0
