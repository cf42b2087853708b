SELECT gift_bronze_sk, client, gift_type, gift_channel, donor_type, gift_amount
FROM newest ANTI JOIN suppressed USING (gift_bronze_sk)
