SELECT gift_bronze_sk, client, donor_id, gift_date, gift_amount, campaign_code,
       EXISTS (FROM sourcecode_bronze p WHERE p.client = g.client AND p.campaign_code = g.campaign_code)
           AS tracked_campaign,
       row_number() OVER (PARTITION BY client, donor_id ORDER BY gift_date, gift_amount DESC, gift_bronze_sk)
           AS donor_gift_number,
       coalesce(data_processed_at, TIMESTAMP '2025-04-01') AS data_processed_at
FROM usable g
