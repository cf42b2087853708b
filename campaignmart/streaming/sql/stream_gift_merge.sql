SELECT gift_bronze_sk, client, donor_id, gift_date, gift_amount, source_code, update_ts
FROM usable ANTI JOIN gift_deletes USING (gift_bronze_sk)
