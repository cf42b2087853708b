SELECT gift_bronze_sk, client, donor_id, gift_date, gift_amount, update_ts,
       row_number() OVER (PARTITION BY client, donor_id ORDER BY gift_date, gift_amount DESC, gift_bronze_sk)
           AS donor_gift_number
FROM unremoved
