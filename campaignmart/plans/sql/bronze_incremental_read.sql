SELECT gift_bronze_sk, client, donor_id, gift_date, gift_amount, update_ts FROM batch
